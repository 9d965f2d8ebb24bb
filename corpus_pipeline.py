"""From raw documents to training ids, in stages that each work on what the one before kept.

Run it on a folder of tables, ``documents`` and ``benchmark`` among them::

    from corpus_pipeline import run
    run(spark, "/data/raw").write.parquet("/data/training-ids")

Piece ids need a SentencePiece model in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm import decontamination, language_id, piece_encoding, private_data, simhash_dedup
from tripmart.session import new_work_dir
from tripmart.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter and those whose language stays in doubt."""
    return language_id.keep_identified(docs, language_id.fit(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_dedup.drop_near_duplicates(docs, radius=2, shingle_words=3)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold items of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and words that give it away, by their kind."""
    return private_data.mask_private_data(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's piece ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as f:
        return piece_encoding.encode_texts(docs, f.read())


STAGES = [
    ("language", identify_language),
    ("near copies", drop_near_copies),
    ("benchmark copies", drop_benchmark_copies),
    ("personal data", mask_personal_data),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written to the shared folder and read again."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
