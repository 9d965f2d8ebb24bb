"""Personal data in texts: patterns, and words that give protected values away.

Email addresses, IP addresses, card and phone numbers are found by pattern. A
word that keeps turning up in documents with one such value, and seldom elsewhere, tells
readers whose value was removed. How much a word reveals is estimated from the
whole corpus, and words over the threshold are marked as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.session import new_work_dir

KINDS = ("email", "ip", "card", "phone", "term")

# Possessive repeats never try again inside what they took, so no run of characters makes
# them slow or deep. An address starts where a run does, or where the last one ended.
_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_WORD = r"\p{L}{3,}"


def _luhn(digits: Column) -> Column:
    """Whether a string of at most 19 digits passes the Luhn check."""
    places = F.sequence(F.lit(1), F.length(digits))
    value = F.transform(places, lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * (2 - i % 2))
    return F.aggregate(value, F.lit(0), lambda total, v: total + v - F.when(v > 9, 9).otherwise(0)) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"\A{_BYTE}(?:\.{_BYTE}){{3}}\z")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it, also inside loops."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _running_sums(sizes: Column) -> Column:
    """The sum before each element. Blocks are summed first, so long arrays stay cheap."""
    block = 256
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, b: a + b)
    heads = F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / block).cast("int"))

    def of(blocks: Column) -> Column:
        def within(b: Column) -> Column:
            places = F.sequence(F.lit(0), F.least(F.lit(block), F.size(sizes) - b * block) - 1)
            before = total(F.slice(blocks, F.lit(1), b))
            return _let(before, lambda t: F.transform(places, lambda i: t + total(F.slice(sizes, b * block + 1, i))))

        return F.flatten(F.transform(heads, within))

    return _let(F.transform(heads, lambda b: total(F.slice(sizes, b * block + 1, F.lit(block)))), of)


_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _spans(text: Column, pattern: str | Column, number: int, valid: Callable[[Column], Column] | None = None) -> Column:
    """``start, kind, end, value`` of each match, in characters from 0, end exclusive.

    The pieces between matches give the places: a match starts where the
    pieces and matches before it end.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    none = F.array().cast(_SPANS)

    def placed(found: Column) -> Column:
        gaps = F.slice(F.transform(F.split(text, pattern, -1), F.length), F.lit(1), F.size(found))
        steps = lambda gaps: F.zip_with(gaps, found, lambda g, m: g + F.length(m))
        starts = _let(gaps, lambda gaps: F.zip_with(gaps, _let(steps(gaps), _running_sums), lambda g, before: g + before))
        spans = F.zip_with(
            starts,
            found,
            lambda at, m: F.struct(at.alias("start"), F.lit(number).alias("kind"), (at + F.length(m)).alias("end"), m.alias("value")),
        )
        return F.filter(spans, lambda x: valid(x["value"])) if valid else spans

    return _let(F.regexp_extract_all(text, pattern, 0), lambda found: F.when(F.size(found) > 0, placed(found).cast(_SPANS)).otherwise(none))


def pattern_spans(text: Column) -> Column:
    """Email addresses, IP addresses, card and phone numbers in ``text``, by start and then kind."""
    text = F.coalesce(text, F.lit(""))
    found = []
    for number, (kind, pattern) in enumerate(_PATTERNS.items()):
        sign = {"email": "@", "phone": "+"}.get(kind)
        seen = F.when(F.contains(text, F.lit(sign)), text).otherwise("") if sign else text
        found.append(_spans(seen, pattern, number, lambda value, kind=kind: _valid(kind, value)))
    return F.array_sort(F.concat(*found))


def _lower(text: Column) -> Column:
    """``text`` in lower case, each character at its place: the one capital that would become two letters is replaced first."""
    return F.lower(F.replace(text, F.lit("\u0130"), F.lit("I")))


def _terms(text: Column) -> Column:
    """Distinct words of a text in lower case, without those inside email addresses."""
    outside = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, _PATTERNS["email"], " ")).otherwise(text)
    return F.array_distinct(F.regexp_extract_all(_lower(outside), F.lit(_WORD), 0))


def revealing_terms(
    docs: DataFrame, protected: DataFrame, least_contexts: int = 3, least_share: float = 0.5, least_bits: float = 3.0
) -> DataFrame:
    """``term, value``: words that reveal a protected value.

    ``protected`` has ``context, values, terms`` for each document with such values: a hash of its text, and
    what the text holds. A word reveals a value if ``least_contexts`` different texts hold both
    (copies of one text count once), if at least ``least_share`` of the documents with the word hold
    the value, and if the word makes the value ``least_bits`` bits likelier than it is in the corpus.
    """
    total, lift = docs.count(), 2.0**least_bits
    held = protected.select("context", F.explode("values").alias("value")).groupBy("context", "value").agg(F.count("*").alias("copies"))
    # No word can reveal a value that is in too few texts or too many documents.
    holders = held.groupBy("value").agg(F.count("*").alias("contexts"), F.sum("copies").alias("holders"))
    holders = holders.where((F.col("contexts") >= least_contexts) & (F.col("holders") * lift <= total)).drop("contexts")
    path = new_work_dir(docs.sparkSession, "protected-values")
    held.join(holders, "value").write.parquet(f"{path}/held")
    held = docs.sparkSession.read.parquet(f"{path}/held")
    most = held.agg(F.max("holders")).first()[0] or 0

    # Nor can a word do so that is in more documents than the most frequent value allows.
    frequency = docs.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("documents"))
    frequency = frequency.where((F.col("documents") >= least_contexts) & (F.col("documents") * least_share <= most))
    texts = protected.select("context", "terms").join(held.select("context").distinct(), "context", "left_semi").dropDuplicates(["context"])
    words = texts.select("context", F.explode("terms").alias("term")).join(frequency, "term")
    both = words.join(held, "context").where(F.col("documents") * least_share <= F.col("holders"))
    both = both.groupBy("term", "value", "documents", "holders").agg(F.count("*").alias("contexts"), F.sum("copies").alias("together"))
    share = F.col("together") / F.col("documents")
    telling = (F.col("contexts") >= least_contexts) & (share >= least_share) & (share * total >= F.col("holders") * lift)
    return both.where(telling).select("term", "value")


def _same_text(a: DataFrame, b: DataFrame) -> Column:
    """Whether rows of two frames have one doc_id, or none, and one text. Rows that share an id can differ in text."""
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["context"] == b["context"])


def _find(docs: DataFrame, **thresholds: float) -> DataFrame:
    """``doc_id, context, spans`` for each document, ``context`` being a hash of its text."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("context"))
    folder = new_work_dir(spark, "private-data")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        """Written once, so that later steps neither repeat the work nor guess its size."""
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    found = docs.withColumn("spans", pattern_spans(F.col("text")))
    terms = F.when(F.size("spans") > 0, _terms(F.col("text")))
    base = stored(found.select("doc_id", "context", "spans", terms.alias("terms")), "patterns")
    protected = base.where("size(spans) > 0").select("context", F.array_distinct("spans.value").alias("values"), "terms")
    terms = stored(revealing_terms(docs, protected, **thresholds).select("term").distinct(), "terms")
    words = docs.select("doc_id", "context", F.explode(_terms(F.col("text"))).alias("term"))
    marked = words.join(terms, "term").groupBy("doc_id", "context").agg(F.sort_array(F.collect_set("term")).alias("terms"))
    marked = stored(marked, "marked")
    any_term = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    extra = docs.join(marked, _same_text(docs, marked)).select(marked["doc_id"], marked["context"], _spans(_lower(docs["text"]), any_term, 4).alias("extra"))
    extra = extra.dropDuplicates(["doc_id", "context"])
    apart = lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))
    both = F.concat("spans", F.filter(F.coalesce("extra", F.array().cast(_SPANS)), apart))
    return base.join(extra, _same_text(base, extra), "left").select(base["doc_id"], base["context"], F.array_sort(both).alias("spans"))


def find_private_data(docs: DataFrame, **thresholds: float) -> DataFrame:
    """``doc_id, spans`` for each document: what its patterns match, and words that reveal such values.

    Spans are ``start, kind, end``, in characters, ``kind`` being a place in :data:`KINDS`. Terms are
    marked wherever they stand, unless they overlap a pattern's span. A null text has none.
    ``thresholds`` are those of :func:`revealing_terms`. Other columns are ignored. Rows that share a
    doc_id, or have none, are judged each by its own text.
    """
    return _find(docs, **thresholds).drop("context")


def mask_private_data(docs: DataFrame, **thresholds: float) -> DataFrame:
    """``docs`` with each span of :func:`find_private_data` replaced by its kind in brackets, as ``[email]``.

    Columns are as they were.
    """
    folder = new_work_dir(docs.sparkSession, "private-spans")
    found = _find(docs, **thresholds).where("size(spans) > 0").dropDuplicates(["doc_id", "context"])
    found.select(F.struct("doc_id", "context", "spans").alias("private")).write.parquet(folder)
    private = docs.sparkSession.read.parquet(folder)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    text = docs["text"]

    def step(done: Column, s: Column) -> Column:
        # Where spans of two kinds overlap, nothing between them is left to keep.
        gap = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        mark = F.concat(F.lit("["), F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), F.lit("]"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["out"], gap, mark).alias("out"))

    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    masked = lambda spans: F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)
    spans = F.coalesce(private["private.spans"], F.array().cast(_SPANS))
    columns = [_let(spans, masked).alias(c) if c == "text" else docs[c] for c in docs.columns]
    own = docs["doc_id"].eqNullSafe(private["private.doc_id"]) & (F.xxhash64(text) == private["private.context"])
    return docs.join(private, own, "left").select(*columns)
