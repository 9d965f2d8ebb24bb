"""Toxicity on the corpus's own held-out labels, and words disguised for the test."""

import math

from pyspark.sql import functions as F

from tripmart.llm import toxicity


def test_held_out_labels_and_disguises(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select("doc_id", "text")
    labelled = docs.join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = toxicity.fit(labelled.where(~held_out).drop("toxic"), labelled)
    rows = labelled.where(held_out).select("toxic", toxicity.toxicity_column(F.col("text"), model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in rows)
    hits = sum(r.toxic for r in rows if r.score >= 0.3)
    assert hits >= 0.9 * sum(r.toxic for r in rows)
    assert hits >= 0.9 * sum(r.score >= 0.3 for r in rows)
    score = toxicity.Scorer(model)
    for text in ("an 1d10t here", "an i d i o t here", "an idiooot here", "5tup1d!", "$tup!d", "m.o.r.o.n", "an IDIOT"):
        assert score(text) > 0.5, text
    for text in ("an i  d  i  o  t here", "i,d,i,o,t", "i\nd\ni\no\nt", "an i . d . i . o . t", "i\u2003d\ti o  t"):
        assert score(text) > 0.5, text
    stretched = "idi" + "o" * 60 + "t", "1d1" + "0" * 90 + "t", "1d10t_" * 20
    for text in ("such a m o r o n", "y o u a r e a n i d i o t", "I s a y y o u a r e s u c h a m 0 r 0 n a n d t h a t i s a l l", *stretched):
        assert score(text) > 0.5, text
    for text in ("", "the thing", "10:45 on 3rd street", "a b c", "!!!", "1" * 100_000, "a " * 1000, "t h i s i s a w o r d", "1 0 " * 9000):
        assert score(text) < 0.3, text


def test_no_labels(spark):
    rows = spark.createDataFrame([(1, None, None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(rows, rows)
    assert rows.select(toxicity.toxicity_column(F.col("text"), model)).first()[0] == 0


def test_every_label_teaches(spark):
    """Rare words, made up for the test, each in as few toxic documents as suffice."""
    name = F.translate(F.lpad((F.col("id") % 1000).cast("string"), 3, "0"), "0123456789", "abcdefghkm")
    toxic = F.col("id") < 4000
    text = F.when(toxic, F.concat(F.lit("you qu"), name)).otherwise("you there")
    rows = spark.range(60_000).select(F.col("id").alias("doc_id"), text.alias("text"), toxic.cast("int").alias("toxic"))
    model = toxicity.fit(rows.drop("toxic"), rows, least_chance=0.6)
    assert len(model.words) == 1000
    assert model.base == 4000 / 60_000
    # Each of the words begins with q.
    assert abs(model.letters["^^^q"] - 1000 * 10 * math.log1p(4)) < 1


def test_letters_of_large_scripts(spark):
    """Insults and harmless words made up for the test, spaced out."""
    texts = [(i, "傻瓜 你好", 1) for i in range(8)] + [(i, "你好 世界", 0) for i in range(8, 40)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.fit(rows.drop("toxic"), rows)
    assert set(model.words) == {"傻瓜"}
    assert not any("世" in run for run in model.letters)
    score = toxicity.Scorer(model)
    assert score("傻 瓜 你 好") > 0.5 > score("你 好 世 界")
