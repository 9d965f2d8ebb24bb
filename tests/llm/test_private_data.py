"""Personal data against plain regular expressions. All addresses and numbers are made up for the test."""

import random
import re

import pytest

from tripmart.llm import private_data as pd

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    out = []
    for kind, pattern in enumerate((EMAIL, IP, CARD, PHONE)):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = (
                True,
                kind == 1 and all(int(p) <= 255 for p in m[0].split(".")),
                14 <= len(digits) <= 19 and luhn(digits),
                10 <= len(digits) <= 15,
            )[kind]
            if good:
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def texts():
    rng = random.Random(6)
    parts = ["a.b@c-d.example", "_x@y.z", "@", ".", "..", "é", "😀", " ", "-", "+", "(", ")", "1", "25", "256", "0010", "1.2.3.4", "0", "10.0.0.1"]
    parts += ["4111 1111 1111 1111", "5500-0000-0000-0004", "+1 (202) 555-0143", "word", "\n", "%", "1.2.3.4.5.6.7.8", "٣"]
    return [None, "", "@" * 50, "a@b.c_d@e.f"] + ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(1500)]


def test_patterns_match_their_definition(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: [tuple(s)[:3] for s in r.spans if s.kind < 4] for r in pd.find_private_data(docs).collect()}
    for i, text in rows:
        assert got[i] == plain(text), repr(text)


@pytest.mark.parametrize(
    "text, matches",
    [("9" * 300_000, 0), ("a" * 300_000, 0), ("a@" + "b." * 100_000 + "c", 1), ("1 " * 150_000, 0), ("1." * 20_000, 5000)],
)
def test_long_runs(spark, text, matches):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert len(docs.select(pd.pattern_spans(docs.text)).first()[0]) == matches


def test_many_matches_in_one_text(spark):
    text = "x a@b.cd, " * 1000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert [tuple(s)[:3] for s in docs.select(pd.pattern_spans(docs.text)).first()[0]] == plain(text)


def test_word_that_gives_a_value_away(spark):
    rows = [(i, f"{w} Quillon wrote from q@mail.example {w} today") for i, w in enumerate(["one", "two", "three", "four"])]
    rows += [(10 + i, f"nobody wrote from home today {i}") for i in range(60)] + [(99, "Ask Quillon, quillonx")]
    copies = [(200 + i, "Rarely wrote r@mail.example") for i in range(9)]
    docs = spark.createDataFrame(rows + copies, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in pd.find_private_data(docs).collect()}
    assert found[99] == [(4, 4, 11)]
    assert found[0] == [(4, 4, 11), (0, 23, 37)]
    assert found[12] == [] and found[200] == [(0, 13, 27)]


def test_word_far_from_the_value(spark):
    body = " we thank you for your order and will send it soon" * 5
    rows = [(i, f"Quillon{body} w{i} q@mail.example") for i in range(4)] + [(10 + i, f"hello{body} {i}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start) for s in r.spans] for r in pd.find_private_data(docs).collect()}
    assert found[0] == [(4, 0), (0, len(rows[0][1]) - 14)]
    assert found[12] == []


def test_masking(spark):
    docs = spark.createDataFrame([(1, "to a@b.cd, 1.2.3.4!", 5), (2, None, 6), (3, "clean", 7), (None, "a@b.cd", 8)], "doc_id long, text string, spans int")
    got = sorted(pd.mask_private_data(docs).collect(), key=lambda r: r.spans)
    assert [tuple(r) for r in got] == [(1, "to [email], [ip]!", 5), (2, None, 6), (3, "clean", 7), (None, "[email]", 8)]


def test_rows_that_share_an_id_are_masked_each(spark):
    rows = [(1, "nothing here"), (1, "mail a@b.cd now"), (1, "mail a@b.cd now"), (1, "write to x.y@b.cd"), (None, "ip 10.0.0.1"), (None, "plain"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = ["nothing here", "mail [email] now", "mail [email] now", "write to [email]", "ip [ip]", "plain"]
    assert sorted(r.text for r in pd.mask_private_data(docs).where("text is not null").collect()) == sorted(want)
    assert pd.mask_private_data(docs).where("text is null").count() == 1


def test_terms_are_cut_out_where_they_stand(spark):
    # Lower case would make two letters of the first, and so shift all that follows.
    rows = [(i, f"\u0130\u0130 {i} Quillfeather, q@x.yz \u0130") for i in range(5)] + [(9, "\u0130 by QUILLFEATHER. \u0130")]
    rows += [(10 + i, f"other text number {i}") for i in range(60)]
    masked = pd.mask_private_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id < 10").collect()
    assert {r.doc_id: r.text for r in masked} == {i: f"\u0130\u0130 {i} [term], [email] \u0130" for i in range(5)} | {9: "\u0130 by [term]. \u0130"}
