"""Jobs over the stored tables; each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.llm import archive, bytepairs, filteraudit, leaks, licenses, lossdiff, passages, quality, shards, similar, tokenfiles, urls
from opsframe.session import bound_batches, work_path

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Verdict, host and beginning of the path.
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents to a token file and report what it holds of each."""
    bound_batches(spark)
    path = work_path(spark, "tokens")
    tokenfiles.write_token_file(_table(spark, base_dir, "documents"), _tokenizer(TOKENIZER_FILE), path)
    return tokenfiles.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def text_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repetition measures of every document and whether it is kept."""
    return quality.quality_rules(_table(spark, base_dir, "documents").select("doc_id", "text")).drop("text")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Put all documents into eight shards of near-equal bytes."""
    placed = shards.assign_shards(_table(spark, base_dir, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and list its records."""
    path = work_path(spark, "archive")
    archive.write_archive(_table(spark, base_dir, "pages"), path)
    sizes = archive.read_payloads(spark, path).select("digest", F.octet_length("payload").cast("long").alias("payload_bytes"))
    records = archive.read_headers(spark, path).join(sizes, "digest")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents, decode the ids, and give digests of both."""
    coded = bytepairs.round_trip(_table(spark, base_dir, "documents").select("doc_id", "text"), _tokenizer(RANK_FILE))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), "n_split")


def passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove 50-word passages that an earlier document holds, and give a digest of what is left."""
    left = passages.remove_repeated_passages(_table(spark, base_dir, "documents").select("doc_id", "text"), 50)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group all documents that share at least 80 percent of their five-word shingles."""
    bound_batches(spark)
    return similar.near_duplicates(_table(spark, base_dir, "documents"), 5, 80)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold benchmark text, one row for each item found."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    found = leaks.find_benchmark_text(docs, _table(spark, base_dir, "benchmark")).select("doc_id", F.explode("benchmark_matches").alias("match"))
    return found.select("doc_id", "match.*")


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.find_licenses(_table(spark, base_dir, "documents"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents by their likeness to those labelled good."""
    bound_batches(spark)
    good = _table(spark, base_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    return lossdiff.score_texts(_table(spark, base_dir, "documents"), good)


def filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five text filters remove from the documents of each language, in every order of filters."""
    return filteraudit.audit_filters(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by its words."""
    pages = _table(spark, base_dir, "pages")
    return urls.judge_urls(pages, URL_RULES, urls.fit_urls(pages))
