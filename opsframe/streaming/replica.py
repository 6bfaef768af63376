"""A replica of a keyed table kept current from a change feed read as a stream.

Each micro-batch (``foreachBatch``) does three things:

1. adds the batch's transaction end records to an end-record log (one folder per batch,
   overwritten if the batch is repeated);
2. splits the not-yet-applied row changes (earlier pending ones plus the batch's) into
   committed (commit record seen, no rollback), rolled back, and still pending;
3. merges the committed changes into the replica, which is stored in hash buckets of the
   key: only the buckets the batch touches are read, merged (highest sequence number wins,
   delete markers kept) and written to a new version; readers take each bucket's latest one.

Because the merge keeps sequence numbers and delete markers, a late change never overwrites
a newer one and never revives a deleted key, and repeating a batch -- which ``foreachBatch``
may do after a failure -- gives the same replica. A version is never changed after its batch, so
a failure at any moment leaves the replica as it was before the batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsframe.operators.changes import latest_by_key
from opsframe.session import ensure_checkpoint_dir
from opsframe.sources.sinks import path_exists

BUCKETS = 64


_exists = path_exists


class ReplicaWriter:
    """``foreachBatch`` function maintaining a bucketed replica under ``folder``."""

    def __init__(self, folder: str, schema: StructType, key: str, cols: list[str],
                 seq: str = "change_seq", txn: str = "txn_id", op: str = "op", buckets: int = BUCKETS):
        self.folder, self.schema, self.key, self.cols = folder, schema, key, cols
        self.seq, self.txn, self.op, self.buckets = seq, txn, op, buckets
        self.replica = os.path.join(folder, "replica")
        self.ends = os.path.join(folder, "ends")
        self.pending = os.path.join(folder, "pending")

    def _bucket(self):
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).cast("int")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        ends = batch.filter(F.col(self.op).isin("C", "R")).select(self.txn, self.op)
        ends.write.mode("overwrite").parquet(os.path.join(self.ends, f"batch={batch_id}"))
        status = (
            spark.read.parquet(self.ends).groupBy(self.txn)
            .agg(F.bool_or(F.col(self.op) == "C").alias("_c"), F.bool_or(F.col(self.op) == "R").alias("_r"))
        )
        rows = batch.filter(F.col(self.op).isin("I", "U", "D")).select(*self.schema.fieldNames())
        previous = self._latest_pending(spark, batch_id)
        if previous is not None:
            rows = rows.unionByName(previous)
        rows = rows.dropDuplicates([self.seq])
        with_status = rows.join(status, self.txn, "left")
        committed = with_status.filter(F.col("_c") & ~F.col("_r")).select(*self.schema.fieldNames())
        waiting = with_status.filter(F.col("_c").isNull()).select(*self.schema.fieldNames())
        waiting.write.mode("overwrite").parquet(os.path.join(self.pending, f"v={batch_id:012d}"))
        self._merge(spark, committed, batch_id)
        batch.unpersist()

    def _latest_pending(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        if not _exists(spark, self.pending):
            return None
        versions = (
            spark.read.parquet(self.pending).select("v").distinct()
            .filter(F.col("v") < batch_id).agg(F.max("v")).first()[0]
        )
        if versions is None:
            return None
        return spark.read.parquet(self.pending).filter(F.col("v") == versions).drop("v")

    def _rows(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """Rows of each bucket's latest version, of batches before ``before`` only.

        Versions are whole buckets in a folder for each batch, so the last complete version stays
        readable while the next one is written. A folder without its success marker is not read.
        """
        if not _exists(spark, self.replica):
            return None
        versions = spark.read.parquet(self.replica).groupBy("bucket", "version").agg(F.count(F.lit(1)).alias("n"))
        newest = versions.agg(F.max("version")).first()[0]
        if before is None and newest is not None and not _exists(spark, os.path.join(self.replica, f"version={newest}", "_SUCCESS")):
            before = newest
        if before is not None:
            versions = versions.filter(F.col("version") < before)
        # One row for each bucket.
        latest = versions.groupBy("bucket").agg(F.max("version").alias("version"))
        return spark.read.parquet(self.replica).join(F.broadcast(latest), ["bucket", "version"])

    def _merge(self, spark: SparkSession, committed: DataFrame, batch_id: int) -> None:
        changes = committed.select(self.key, *self.cols, self.seq, self.op).withColumn("bucket", self._bucket())
        # At most ``buckets`` distinct values reach the driver.
        touched = [r[0] for r in changes.select("bucket").distinct().collect()]
        if not touched:
            return
        parts = changes
        stored = self._rows(spark, before=batch_id)
        if stored is not None:
            parts = parts.unionByName(stored.filter(F.col("bucket").isin(*touched)).select(*parts.columns))
        merged = latest_by_key(parts.drop("bucket"), self.key, self.cols, self.seq, self.op)
        target = os.path.join(self.replica, f"version={batch_id}")
        merged.withColumn("bucket", self._bucket()).write.mode("overwrite").partitionBy("bucket").parquet(target)

    def current(self, spark: SparkSession) -> DataFrame:
        """Visible replica rows: delete markers removed."""
        table = self._rows(spark)
        if table is None:
            return spark.createDataFrame([], self.schema).select(self.key, *self.cols, self.seq)
        return table.filter(F.col(self.op) != "D").select(self.key, *self.cols, self.seq)


def run_replica(
    spark: SparkSession, landing: str, folder: str, schema: StructType, key: str, cols: list[str],
    file_format: str = "parquet", files_per_batch: int | None = 1,
) -> DataFrame:
    """Process every change file that has arrived and return the replica's visible rows."""
    ensure_checkpoint_dir(spark)
    writer = ReplicaWriter(folder, schema, key, cols)
    reader = spark.readStream.schema(schema).format(file_format)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.load(landing).writeStream.foreachBatch(writer)
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return writer.current(spark)
