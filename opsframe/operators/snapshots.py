"""Comparing a table with its copy: bucketed counts and checksums, and row-level differences.

Checksums are order-independent sums of 64-bit row hashes per key bucket, so both sides are
summarised with one partial aggregate each and only ``buckets`` small rows are compared.
The row-level detail treats both sides as multisets (NULL equal to NULL).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bucket_checksums(df: DataFrame, key: str, buckets: int = 64) -> DataFrame:
    """Per key bucket: row count and the decimal sum of all rows' 64-bit hashes."""
    # Hashing skips NULLs, so each column's NULL flag is hashed too: a value moved to another
    # column changes the hash.
    row_hash = F.xxhash64(*[part for c in df.columns for part in (F.col(c), F.col(c).isNull())]).cast("decimal(38,0)")
    return df.groupBy(F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(row_hash).alias("checksum")
    )


def row_text(columns: Sequence[str]) -> Column:
    """The values of a row as one text, which only a row of equal values has: each value's length
    stands before it, and NULL has none."""
    plain = [F.col(c).cast("string") for c in columns]
    return F.concat(*[F.coalesce(F.concat(F.length(value), F.lit(":"), value), F.lit("-")) for value in plain])


def set_digest(columns: Sequence[str]) -> Column:
    """Aggregate: a digest of all rows of a group that ignores their order but not their number.

    Each row's SHA-256 is cut into four numbers. Their sums are exact, so repeated rows count, and
    partial sums keep a large group from gathering in one task.
    """
    row = F.sha2(row_text(columns), 256)
    part = lambda k: F.conv(F.substring(row, 16 * k + 1, 16), 16, 10).cast("decimal(20,0)")
    return F.sha2(F.concat_ws(",", F.count(F.lit(1)), *[F.sum(part(k)).cast("string") for k in range(4)]), 256)


def compare_all_buckets(source: DataFrame, copy: DataFrame, key: str, buckets: int = 1000) -> DataFrame:
    """Row counts and digests of both sides for every bucket of an integer key, and whether they are the ``same``."""
    sides = [
        rows.groupBy(F.pmod(key, F.lit(buckets)).cast("long").alias("bucket")).agg(
            F.count(F.lit(1)).alias(f"{side}_rows"), set_digest(source.columns).alias(f"{side}_checksum"))
        for side, rows in (("source", source), ("copy", copy))
    ]
    return sides[0].join(sides[1], "bucket", "full_outer").select(
        "bucket", *[F.coalesce(f"{side}_rows", F.lit(0)).alias(f"{side}_rows") for side in ("source", "copy")], "source_checksum", "copy_checksum",
        F.col("source_checksum").eqNullSafe(F.col("copy_checksum")).alias("same"),
    )


def compare_buckets(source: DataFrame, copy: DataFrame, key: str, buckets: int = 64) -> DataFrame:
    """Buckets whose counts or checksums differ between source and copy."""
    a = bucket_checksums(source, key, buckets).withColumnsRenamed({"rows": "source_rows", "checksum": "source_sum"})
    b = bucket_checksums(copy, key, buckets).withColumnsRenamed({"rows": "copy_rows", "checksum": "copy_sum"})
    return a.join(b, "bucket", "full_outer").filter(
        ~F.col("source_rows").eqNullSafe(F.col("copy_rows")) | ~F.col("source_sum").eqNullSafe(F.col("copy_sum"))
    )


def row_differences(source: DataFrame, copy: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Row images that occur more often on one side: ``side, *cols, n``."""
    cols = list(cols or source.columns)
    a = source.groupBy(*cols).agg(F.count(F.lit(1)).alias("_na"))
    b = copy.groupBy(*cols).agg(F.count(F.lit(1)).alias("_nb")).select(
        *[F.col(c).alias(f"_b_{c}") for c in cols], "_nb")
    cond = None
    for c in cols:
        e = F.col(c).eqNullSafe(F.col(f"_b_{c}"))
        cond = e if cond is None else cond & e
    joined = a.join(b, cond, "full_outer")
    diff = F.coalesce(F.col("_na"), F.lit(0)) - F.coalesce(F.col("_nb"), F.lit(0))
    image = [F.when(F.col("_na").isNotNull(), F.col(c)).otherwise(F.col(f"_b_{c}")).alias(c) for c in cols]
    return joined.filter(diff != 0).select(
        F.when(diff > 0, F.lit("source_only")).otherwise(F.lit("copy_only")).alias("side"),
        *image, F.abs(diff).cast("bigint").alias("n"),
    )


def verify_copy(source: DataFrame, copy: DataFrame, key: str, buckets: int = 64) -> dict:
    """Bucket summary, row detail and the files of ``copy``, which is read from files.

    The bucket checksums run first; the row-level comparison then reads only the buckets
    whose count or checksum differ, so identical parts of large tables are never joined
    row by row. At most ``buckets`` bucket numbers reach the driver.
    """
    summary = compare_buckets(source, copy, key, buckets)
    differing = [r["bucket"] for r in summary.select("bucket").collect()]
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
    if differing:
        rows = row_differences(source.filter(bucket.isin(*differing)), copy.filter(bucket.isin(*differing)))
    else:
        rows = row_differences(source.limit(0), copy.limit(0))
    return {"buckets": summary, "rows": rows, "files": copy.select(F.col("_metadata.file_path").alias("file")).distinct()}
