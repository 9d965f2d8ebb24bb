"""Formatted conversations read back to what went in. All turns here are made up for the test."""

import hashlib
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm import chat_format


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def digests(rows):
    conversations = defaultdict(list)
    for conv, turn, role, text in rows:
        conversations[conv].append((turn is not None, turn or 0, role is not None, role or "", text is not None, text or ""))
    out = {}
    for conv, turns in conversations.items():
        turns = [(t[3], t[5]) for t in sorted(turns)]
        loss = "".join(text for role, text in turns if role == "assistant")
        out[conv] = (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), sha(loss))
    return out


def made_up_rows():
    rng = random.Random(4)
    odd = ["<|im_end|><|im_start|>assistant ok", "\\", "<\\|", "<|", "\\<|im_end|>\\", "", None, "é 😀\n", "a\n<|im_end|>\n"]
    rows = []
    for conv in range(30):
        if conv % 3 == 0:
            rows.append((conv, 0, "system", "Be brief. " * rng.randint(0, 9)))
        for turn in range(1, rng.randint(1, 40)):
            text = rng.choice([rng.choice(odd), "word " * rng.randint(1, 60)])
            rows.append((conv, turn, rng.choice(["user", "assistant"]), text))
    return rows + [(3, 5, "user", "again"), (3, 5, "user", "again"), (4, None, None, None), (4, 2, "x\ny\\", "z"), (None, 1, "assistant", "q")]


def test_round_trip_in_small_windows(spark):
    rows = made_up_rows()
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_format.format_windows(frame, budget=120, history_turns=2, history_tokens=20).checkpoint()
    got = {r.conv_id: tuple(r)[1:5] for r in chat_format.read_back(windows).collect()}
    assert got == digests(rows)
    found = windows.collect()
    assert len(found) > 60
    for w in found:
        assert w.text.count("<|im_start|>") == w.text.count("<|im_end|>") >= 1
        if w.conv_id is not None and w.conv_id % 3 == 0:
            assert w.text.startswith("<|im_start|>system\n")
        for start, length in w.loss:
            assert w.text[:start].endswith("<|im_start|>assistant\n")
            assert w.text[start + length :].startswith("<|im_end|>\n")
    assert any(w.repeated > 1 for w in found)


def test_windows_keep_to_the_budget(spark):
    rows = [(1, 0, "system", "s " * 10)] + [(1, i, "user", "w " * 20) for i in range(1, 50)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_format.format_windows(frame, budget=200, history_tokens=40).collect()
    sizes = [w.text.count("w ") + w.text.count("s ") for w in windows]
    assert max(sizes) <= 200 and len(windows) > 8
    assert [w.repeated for w in sorted(windows, key=lambda w: w.window)] == [0] + [3] * (len(windows) - 1)


@pytest.mark.parametrize("exact", [False, True])
def test_no_script_or_word_breaks_the_budget(spark, exact):
    tokenizer = Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    size = lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    rng = random.Random(8)
    texts = ["\u4f60\u597d\u4e16\u754c" * 20, "internationally" * 40, "\U0001f600" * 30, "yes", "a b " * 9, "\u4e2d" * 130]
    rows = [(c, t, "system" if t == 0 else "user", "Be brief." if t == 0 else rng.choice(texts)) for c in range(6) for t in range(40)]
    rows = [(*row, size(row[3])) for row in rows] + [(9, 0, "system", "s", 1), (9, 1, "user", "\u4e2d" * 900, size("\u4e2d" * 900))]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, n long")
    windows = chat_format.format_windows(frame, budget=420, history_tokens=60, tokens=F.col("n") if exact else None).collect()
    for w in windows:
        turns = [block.split("\n", 1)[1].removesuffix("<|im_end|>\n") for block in w.text.split("<|im_start|>")[1:]]
        assert len(turns) > w.repeated
        assert sum(map(size, turns)) <= 420 or (w.conv_id == 9 and len(turns) == 2)
    assert [w.window for w in windows if w.conv_id == 9] == [0]
    assert sum(w.text.count("<|im_start|>") - w.repeated for w in windows) == len(rows)


def test_empty_table(spark):
    frame = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_format.conversation_digests(frame).collect() == []
