"""Each operator applied to its whole table, as functions of (session, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import (
    decontamination,
    language_id,
    neighbours,
    piece_encoding,
    private_data,
    ranked_search,
    simhash_dedup,
    token_alignment,
    token_counts,
    toxicity,
    url_rules,
)
from tripmart.sources.tables import table_path


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def _tokenizer_file(name: str) -> bytes:
    """A vocabulary file from the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _split(parts: int) -> Column:
    """The part, from 0, that a document falls in by its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it overflows a context of 2,048 tokens."""
    tokens = token_counts.token_count_column(F.col("text"), _tokenizer_file("word_bpe_49k.json").decode())
    return (
        _table(spark, source_dir, "documents")
        .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > 2048)
    )


def piece_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    model = _tokenizer_file("piece_bpe_32k.model")
    ids = piece_encoding.encode_texts(_table(spark, source_dir, "documents").select("doc_id", "text"), model)
    return piece_encoding.decode_ids(ids.drop("text"), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw a fifth of them."""
    docs = _table(spark, source_dir, "documents").withColumn("held_out", _split(5) == 0)
    model = language_id.fit(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language_id.language_column(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark, with the items."""
    docs, items = _table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark")
    return decontamination.find_contamination(docs, items)


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest rows to every fiftieth embedding."""
    vectors = _table(spark, source_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of a quarter of them."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", (_split(4) == 2).alias("held_out"))
    labels = _table(spark, source_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit(docs.where("not held_out"), labels)
    scored = docs.select("doc_id", "held_out", toxicity.toxicity_column(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_private_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, and where each span lies."""
    found = private_data.find_private_data(_table(spark, source_dir, "documents"))
    names = F.array(*map(F.lit, private_data.KINDS))

    def listed(spans: Column) -> Column:
        one = lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))
        return F.array_join(F.transform(spans, one), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] < 4)
    counts = [count(k).alias(f"n_{kind}") for k, kind in enumerate(private_data.KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


#: Rules for crawled pages: host, beginning of the path, verdict.
PAGE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which crawled pages the URL rules let through."""
    rules = spark.createDataFrame(PAGE_RULES, "rule_host string, rule_path string, verdict string")
    return url_rules.judge_urls(_table(spark, source_dir, "pages"), rules)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint in hexadecimal."""
    found = simhash_dedup.near_duplicates(_table(spark, source_dir, "documents"), radius=2, shingle_words=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def matched_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer's tokens match in every document."""
    definition, model = _tokenizer_file("byte_bpe_50k.json").decode(), _tokenizer_file("piece_bpe_32k.model")
    return token_alignment.align_tokens(_table(spark, source_dir, "documents"), definition, model)


def documents_for_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.search(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"), k=20)
