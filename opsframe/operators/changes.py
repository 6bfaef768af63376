"""Change tables: committed row changes, table state at a time, merges, diffs and guards.

A change table has key and payload columns, ``op`` (``I``, ``U``, ``D``), a sequence
number that is unique and grows with time, a change time and an outermost transaction id.
Transaction end records carry ``op`` ``C`` (commit) or ``R`` (rollback) and no payload.

Every state computation here is a per-key ``max_by`` over the sequence number. Spark
aggregates it partially on the map side, so a key that changes very often costs one small
row per task before the shuffle, never a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_OPS = ("I", "U", "D")


def join_on_key(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    """Join on one key column where NULL keys match each other, keeping one key column."""
    other = right.withColumnRenamed(key, "_jk")
    joined = left.join(other, left[key].eqNullSafe(other["_jk"]), how)
    if how in ("left_semi", "left_anti"):
        return joined
    if how == "full_outer":
        return joined.withColumn(key, F.coalesce(F.col(key), F.col("_jk"))).drop("_jk")
    return joined.drop("_jk")


def committed_changes(
    changes: DataFrame, txn: str = "txn_id", seq: str = "change_seq", op: str = "op"
) -> DataFrame:
    """Row changes whose transaction has a commit record and no rollback record.

    Open transactions (no end record) count as not committed. Redelivered copies of a
    change (equal sequence numbers) are kept once. Columns are returned as stored.
    """
    ends = (
        changes.filter(F.col(op).isin("C", "R"))
        .groupBy(txn)
        .agg(
            F.bool_or(F.col(op) == "C").alias("_committed"),
            F.bool_or(F.col(op) == "R").alias("_rolled_back"),
        )
        .filter(F.col("_committed") & ~F.col("_rolled_back"))
        .select(txn)
    )
    rows = changes.filter(F.col(op).isin(*ROW_OPS))
    return rows.join(ends, txn, "left_semi").dropDuplicates([seq]).select(*changes.columns)


def latest_by_key(
    changes: DataFrame,
    key: str,
    cols: Sequence[str],
    seq: str = "change_seq",
    op: str = "op",
) -> DataFrame:
    """Per key, the change with the greatest sequence number, delete markers included.

    Returns ``key, *cols, seq, op``; callers drop ``op = 'D'`` rows for the visible state.
    """
    latest = F.max_by(F.struct(*cols, seq, op), F.col(seq)).alias("_last")
    return changes.groupBy(key).agg(latest).select(key, "_last.*")


def state_at(
    changes: DataFrame,
    key: str,
    cols: Sequence[str],
    until: Column | None = None,
    seq: str = "change_seq",
    op: str = "op",
    at: str = "changed_at",
) -> DataFrame:
    """The table as of ``until`` (all changes when None): one row per present key."""
    if until is not None:
        changes = changes.filter(F.col(at) <= until)
    latest = latest_by_key(changes, key, cols, seq, op)
    return latest.filter(F.col(op) != "D").drop(op)


def merge_batch(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    cols: Sequence[str],
    seq: str = "change_seq",
    op: str = "op",
) -> DataFrame:
    """Merge a batch of changes into a current-state table (``key, *cols, seq``).

    For each key of the batch the change with the highest sequence number wins, compared
    also with the target's row, so repeating a batch or applying an older one changes
    nothing. Keys absent from the batch pass through untouched.
    """
    batch_keys = batch.select(key).distinct()
    untouched = join_on_key(target, batch_keys, key, "left_anti")
    touched = join_on_key(target, batch_keys, key, "left_semi").withColumn(op, F.lit("U"))
    candidates = touched.select(key, *cols, seq, op).unionByName(batch.select(key, *cols, seq, op))
    winners = latest_by_key(candidates, key, cols, seq, op).filter(F.col(op) != "D").drop(op)
    return untouched.select(key, *cols, seq).unionByName(winners)


def diff_states(base: DataFrame, current: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Change table turning ``base`` into ``current``: ``key, *cols, change``.

    ``I`` for keys only in current, ``D`` for keys only in base (payload NULL), ``U`` where a
    payload column differs (NULL equals NULL). Unchanged keys are absent.
    """
    b = base.select(key, *[F.col(c).alias(f"_b_{c}") for c in cols], F.lit(True).alias("_in_b"))
    c = current.select(key, *cols, F.lit(True).alias("_in_c"))
    joined = join_on_key(b, c, key, "full_outer")
    same = reduce(lambda x, y: x & y, [F.col(f"_b_{n}").eqNullSafe(F.col(n)) for n in cols])
    change = (
        F.when(F.col("_in_b").isNull(), F.lit("I"))
        .when(F.col("_in_c").isNull(), F.lit("D"))
        .when(~same, F.lit("U"))
    )
    return (
        joined.withColumn("change", change)
        .filter(F.col("change").isNotNull())
        .select(key, *cols, "change")
    )


def apply_diff(base: DataFrame, diff: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Apply a change table from ``diff_states`` to ``base``; the inverse of the diff."""
    kept = join_on_key(base, diff.select(key), key, "left_anti").select(key, *cols)
    upserts = diff.filter(F.col("change") != "D").select(key, *cols)
    return kept.unionByName(upserts)


def guard_transactions(
    changes: DataFrame, forbidden: Column, txn: str = "txn_id"
) -> tuple[DataFrame, DataFrame]:
    """Split off every transaction holding a forbidden change.

    Returns ``(kept, rejected)``: the changes of transactions without a forbidden change,
    and the distinct rejected transaction ids.
    """
    rejected = changes.filter(forbidden).select(txn).distinct()
    kept = changes.join(rejected, txn, "left_anti").select(*changes.columns)
    return kept, rejected
