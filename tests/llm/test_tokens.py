"""Token counts and piece ids against the libraries that define them, on made-up texts."""

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm import piece_encoding, token_counts


def folder():
    return os.environ["TOKENIZER_DIR"]


def odd_texts():
    rng = random.Random(1)
    pools = [
        "the then there other thing and in on ation Äpfel schön été niño idiot",
        "a b c ▁ 　   ́ é \x1c \x85 \t \r \n \0 ​ 中文字 한국 😀 \U0001f468‍\U0001f469 ﬁ Σ",
        "<|endoftext|> <|startoftext|> <s> </s> <unk> <0x41> 's 're 12345 -- !!! ...",
    ]
    texts = ["", " ", "   ", "\n\n", " x", "x ", "thethethethe", " " * 33 + "a" + " " * 50, "▁x"]
    for _ in range(300):
        parts = rng.choices(" ".join(pools).split(" "), k=rng.randint(1, 40))
        texts.append("".join(p + rng.choice(["", " ", " ", "  ", "\n", " " * rng.randint(1, 40)]) for p in parts))
    for n in (1100, 3000):
        texts.append("".join(rng.choices("abcdefghinorsté", k=n)) + " " * n + "end")
    return texts


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=f"{folder()}/piece_bpe_32k.model")


def test_ids_and_texts_equal_the_library(library):
    with open(f"{folder()}/piece_bpe_32k.model", "rb") as f:
        model = f.read()
    codec, back = piece_encoding.PieceCodec(model), piece_encoding.PieceTexts(model)
    texts = odd_texts()
    for some in (texts[:50], texts[40:], [None, *texts]):
        ids, starts = codec.encode(some)
        for text, a, b in zip(some, starts, starts[1:]):
            assert ids[a:b].tolist() == library.encode(text or ""), repr(text)
            assert back.decode(ids[a:b].tolist()) == library.decode(ids[a:b].tolist()), repr(text)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("chunk", [7, 40, 300, 1 << 16])
def test_counts_equal_the_library(name, chunk):
    tokenizer = Tokenizer.from_file(f"{folder()}/{name}")
    count = token_counts.TokenCounter(Tokenizer.from_file(f"{folder()}/{name}"), chunk, overlap_chars=8)
    texts = odd_texts()
    joined = ["".join(texts[i : i + 30]) for i in range(0, 300, 30)]
    marks = ["x" + "\u0301\u0323" * 40 + " y", "12345678901234567890 " * 20, "\u0130I\u0307" * 90, "中文，字" * 200]
    for text in texts + joined + marks:
        want = len(tokenizer.encode(text, add_special_tokens=False))
        assert count(text) == want, repr(text)


def test_chunks_are_spliced_not_encoded_whole(monkeypatch):
    sizes = []

    class Watched(token_counts._Chunk):
        def __init__(self, tokenizer, text, begin, stop):
            super().__init__(tokenizer, text, begin, stop)
            sizes.append(self.stop - begin)

    monkeypatch.setattr(token_counts, "_Chunk", Watched)
    tokenizer = Tokenizer.from_file(f"{folder()}/byte_bpe_50k.json")
    text = "Some words, and then 1234 more of them.\n" * 1000
    want = len(tokenizer.encode(text, add_special_tokens=False))
    assert token_counts.TokenCounter(tokenizer, 2000, overlap_chars=100)(text) == want
    assert len(sizes) > 15 and max(sizes) < 2500


def test_columns(spark, library):
    with open(f"{folder()}/piece_bpe_32k.model", "rb") as f:
        model = f.read()
    with open(f"{folder()}/word_bpe_49k.json", encoding="utf-8") as f:
        definition = f.read()
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "Hello  World")], "doc_id long, text string")
    ids = piece_encoding.encode_texts(docs.withColumn("ids", F.lit("replaced")), model)
    counts = token_counts.token_count_column(F.col("text"), definition)
    out = piece_encoding.decode_ids(ids, model).select("doc_id", "ids", "decoded", counts.alias("n"))
    pieces = library.encode("Hello  World")
    assert [tuple(r) for r in out.collect()] == [(1, [], "", 0), (2, [], "", 0), (3, pieces, "Hello  World", 2)]
    assert piece_encoding.decode_ids(ids.limit(0), model).collect() == []
