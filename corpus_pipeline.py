"""Pipeline from raw documents to token ids.

Each stage takes the documents that the one before it kept and is written as Parquet before the
next one reads it, so a failed run can go on from its last finished stage. Stages return the
columns of ``documents``; the last one adds ``n_tokens`` and ``ids``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.llm import bytepairs, leaks, passages, quality, similar
from opsframe.llm.aside import named, put_back, set_aside
from opsframe.llm.queries import RANK_FILE
from opsframe.session import bound_batches, work_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out short and repetitive documents."""
    return quality.quality_rules(set_aside(docs, "doc_id", "text")).where("kept").select(*put_back(docs.columns, "doc_id", "text"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document of smallest id; rows without id stay."""
    path = work_path(spark, "similar")
    similar.near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct().write.parquet(path)
    # Read from files, the ids have a known size: Spark moves them to the texts while they are few.
    return docs.join(spark.read.parquet(path), "doc_id", "left_anti").select(*map(named, docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut 50-word passages that a document of smaller id holds too; ``n_chars`` is counted again."""
    left = passages.remove_repeated_passages(set_aside(docs, "doc_id", "text")).select(*put_back(docs.columns, "doc_id", "text"))
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold text of the benchmark."""
    found = leaks.find_benchmark_text(set_aside(docs, "doc_id", "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(F.size("benchmark_matches") == 0).select(*put_back(docs.columns, "doc_id", "text"))


def add_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add byte-level BPE ids and check that they decode to the text. Columns that are already named
    ``n_tokens`` or ``ids`` are replaced."""
    coded = bytepairs.round_trip(set_aside(docs, "doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    ids = F.when(same, F.col("ids")).otherwise(F.raise_error(F.lit("token ids do not decode to their text")).cast("binary"))
    others = [column for column, name in zip(put_back(docs.columns, "doc_id", "text"), docs.columns) if name not in ("n_tokens", "ids")]
    return coded.select(*others, "n_tokens", ids.alias("ids"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark text", drop_benchmark_text),
    ("token ids", add_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one wrote."""
    bound_batches(spark)
    path = work_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
