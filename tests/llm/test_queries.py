"""The text queries over small tables with nulls, repeated rows and clashing columns. All texts are made up for the test."""

import hashlib
import os
import re

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tripmart.llm import queries

TEXTS = [
    "Write to jo@mail.example or call +44 20 7946 0958 today.",
    "Server 10.0.0.1 answers, 10.0.0.999 does not.",
    "Card 4242 4242 4242 4242, again jo@mail.example",
    "<|endoftext|> İ café 😀  two  spaces",
    "",
    None,
]
SCHEMA = "doc_id long, text string, lang string, source string, n_tokens string, spans string, score string, held_out string, ids string"


@pytest.fixture()
def folder(spark, workdir):
    """Every text under its own id, and the first one twice."""
    rows = [(i, t, "en" if i % 2 else None, *"sxxxxx") for i, t in enumerate([*TEXTS, *TEXTS])]
    spark.createDataFrame([*rows, rows[0]], SCHEMA).write.parquet(f"{workdir}/documents.parquet")
    labels = [(i, i % 2) for i in range(12)]
    spark.createDataFrame([*labels, labels[0]], "doc_id long, toxic int").write.parquet(f"{workdir}/labels.parquet")
    return workdir


@pytest.fixture()
def empty_folder(spark, workdir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{workdir}/labels.parquet")
    return workdir


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(answer):
    """``answer`` of each text, for every row of the folder."""
    rows = [(i, *answer(t or "")) for i, t in enumerate([*TEXTS, *TEXTS])]
    return sorted([*rows, rows[0]])


def test_token_counts(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    got = sorted(map(tuple, queries.document_token_counts(spark, folder).collect()))
    assert got == expected(lambda t: (len(t.encode()), count(t), False))


def test_piece_digests(spark, folder):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def answer(text):
        ids = library.encode(text)
        return len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))

    assert sorted(map(tuple, queries.piece_round_trip(spark, folder).collect())) == expected(answer)


def test_private_data_digests(spark, folder):
    kinds = {
        "email": r"jo@mail\.example",
        "ip": r"10\.0\.0\.1(?![0-9])",
        "card": r"4242 4242 4242 4242",
        "phone": r"\+44 20 7946 0958",
    }

    def answer(text):
        found = {kind: [m.span() for m in re.finditer(pattern, text)] for kind, pattern in kinds.items()}
        spans = sorted((a, order, f"{kind}:{a}:{b}") for order, kind in enumerate(kinds) for a, b in found[kind])
        return *(len(found[kind]) for kind in kinds), sha(",".join(s[2] for s in spans))

    rows = queries.document_private_data(spark, folder).collect()
    assert sorted(tuple(r)[:6] for r in rows) == expected(answer)
    for row in rows:
        assert sum(not s.startswith("term") for s in row.spans.split(",") if s) == row.n_email + row.n_ip + row.n_card + row.n_phone


def test_learnt_queries_answer_for_every_row(spark, folder):
    languages = queries.document_languages(spark, folder).collect()
    assert sorted(r.doc_id for r in languages) == sorted([*range(12), 0])
    assert all(0 <= r.score <= 1 and (r.lang_pred == "en" or not TEXTS[r.doc_id % 6]) for r in languages)
    scored = queries.document_toxicity(spark, folder).collect()
    assert sorted(r.doc_id for r in scored) == sorted([*range(12), 0])
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scored)


@pytest.mark.parametrize(
    "query",
    [
        queries.document_token_counts,
        queries.piece_round_trip,
        queries.document_private_data,
        queries.document_languages,
        queries.document_toxicity,
        queries.near_duplicate_documents,
    ],
)
def test_empty_tables(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
