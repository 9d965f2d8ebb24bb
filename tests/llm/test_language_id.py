"""Language identification on the corpus's own held-out documents, and odd texts."""

from pyspark.sql import functions as F

from tripmart.llm import language_id


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = language_id.fit(docs.where(~held_out))
    judged = docs.where(held_out).select("lang", language_id.language_column(F.col("text"), model).alias("p"))
    rows = judged.select("lang", "p.*").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)
    kept = language_id.keep_identified(docs, model)
    assert kept.columns == docs.columns
    assert kept.count() > 0.97 * docs.count()
    # Made up for the test: the first words of two documents in different languages, put together.
    texts = {r.lang: r.text.split()[:60] for r in docs.where("length(text) > 600").collect()}
    mixed = [(" ".join(texts[a] + texts[b]),) for a in texts for b in texts if a < b]
    left = language_id.keep_identified(spark.createDataFrame(mixed, "text string"), model).count()
    assert len(mixed) >= 6 and left <= len(mixed) // 3


def test_words_come_before_their_parts(spark):
    # Made up for the test: "hand" is a word of x, while its letters speak for y.
    rows = [(i, "hand hand mu", "x") for i in range(3)] + [(i + 3, "handy handle bandy", "y") for i in range(9)]
    rows += [(20, None, "x"), (21, "lost", None)]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    score = language_id.Scorer(model)
    assert score("hand")[0] == "x"
    assert score("Bandi")[0] == "y"
    assert score(None) == score("") == score("12 _ %") == ("und", 0.0)
    assert score("漢字")[1] == 0.5
    assert score("10² ½ ① Ⅳ") == ("und", 0.0) and score("hand²")[0] == "x"


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a", None)], "doc_id long, text string, lang string")
    model = language_id.fit(docs)
    assert docs.select(language_id.language_column(F.col("text"), model)).first()[0].lang_pred == "und"
