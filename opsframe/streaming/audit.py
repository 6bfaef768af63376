"""Streaming audit jobs over rollover audit files.

New audit files are read with a declared schema by a file stream; progress is recorded in a
checkpoint folder and results are written by Spark's file sink, whose commit log makes every
file land exactly once: a stop and restart neither loses nor repeats rows. Both jobs run with
``availableNow`` triggers, so a scheduled run processes every file that has arrived since
the last one and then stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.plans.audit import AuditRules, select_events
from opsframe.plans.sessions import FAILED_LOGON, LOGON, failed_logon_bursts
from opsframe.sources.tables import AUDIT_LOG

# Text form of audit timestamps in JSON audit files (microseconds kept).
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def audit_file_stream(spark: SparkSession, landing: str, file_format: str = "json",
                      files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(AUDIT_LOG).format(file_format)
    if file_format == "json":
        reader = reader.option("timestampNTZFormat", JSON_TIMESTAMP)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(landing)


def capture_events(
    spark: SparkSession, landing: str, output: str, checkpoint: str, rules: AuditRules,
    file_format: str = "json", files_per_batch: int | None = None,
) -> DataFrame:
    """Append events matching the audit rules to Parquet files; returns the output so far."""
    events = audit_file_stream(spark, landing, file_format, files_per_batch)
    query = (
        select_events(events, rules).writeStream.format("parquet")
        .option("path", output).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.schema(AUDIT_LOG).parquet(output)


def ingest_audit_files(
    spark: SparkSession, landing: str, table: str, checkpoint: str,
    file_format: str = "json", files_per_batch: int | None = None,
) -> DataFrame:
    """Keep a table partitioned by event day current with newly arrived audit files."""
    events = audit_file_stream(spark, landing, file_format, files_per_batch)
    query = (
        events.withColumn("event_date", F.to_date("event_time"))
        .writeStream.format("parquet").partitionBy("event_date")
        .option("path", table).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.parquet(table).select(*AUDIT_LOG.fieldNames(), F.col("event_date").cast("date"))


def watch_failed_logons(
    spark: SparkSession, landing: str, output: str, checkpoint: str, gap_minutes: int = 60,
    file_format: str = "json", files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the logons of newly arrived audit files and return all bursts of failed ones so far.

    Only logons are stored, so late files may still lengthen or join bursts of any age.
    """
    events = audit_file_stream(spark, landing, file_format, files_per_batch)
    query = (
        events.filter(F.rtrim("action_id").isin(LOGON, FAILED_LOGON)).writeStream.format("parquet")
        .option("path", output).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return failed_logon_bursts(spark.read.schema(AUDIT_LOG).parquet(output), gap_minutes)
