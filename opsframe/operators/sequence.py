"""Ordered operators that stay parallel: per-key neighbours and dense global numbering.

``neighbor_by_key`` finds, for each row, the next (or previous) row of the same key in the
order of a unique integer column -- what ``lead``/``lag`` over ``partitionBy(key)`` computes --
without ever putting all rows of one key into one task. The order column is cut into chunks
of ``width`` consecutive values. Because the values are unique, a chunk holds at most
``width`` rows of a key, so the first window (by key and chunk) has a proven group bound.
Each chunk's first (or last) row is then found with a partial aggregate, and a second window
over the much smaller per-chunk table links each chunk to its neighbour chunk of the same
key. A key with ``n`` rows thus costs windows of at most ``width`` and ``range / width``
rows, whatever its share of the table. That suits dense orders such as sequence numbers. Where
values lie far apart, as log positions and times do, ``width=None`` cuts chunks by rows instead:
the table is dealt into ranges of about equal row counts, and each range is a chunk.

``dense_number`` gives gap-free positions 0..n-1 in a global order: range partitioning
sorts the rows into ordered partitions, the partition-local position comes from
``monotonically_increasing_id`` (partition index in the high bits, row index in the low
bits), and per-partition counts -- one small row per partition -- give each partition its
starting offset. The ordered input is checkpointed first, so counting and numbering read the
same rows in the same order, also after a lost executor is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opsframe.session import ensure_checkpoint_dir

DEFAULT_CHUNK_WIDTH = 1 << 16


def neighbor_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    carry: Sequence[str],
    direction: str = "next",
    prefix: str = "nb_",
    width: int | None = DEFAULT_CHUNK_WIDTH,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add ``prefix + c`` for ``order`` and each ``carry`` column of the neighbouring row.

    ``order`` is an integer column; rows are ordered by it and then by ``tiebreak``. The
    chunk bound of ``width`` rows holds when ``order`` is unique within a key, otherwise
    ties add to it. With ``width=None`` a chunk holds about one shuffle partition's share of all
    rows, for one stored copy of ``df``. Rows without a neighbour get NULLs. ``direction`` is
    ``"next"`` or ``"prev"``.
    """
    if direction not in ("next", "prev"):
        raise ValueError("direction must be 'next' or 'prev'")
    keys = list(keys)
    fields = list(dict.fromkeys([order, *tiebreak, *carry]))
    chunk = "_nb_chunk"
    shift = F.lead if direction == "next" else F.lag
    if width is None:
        staged = chunks_of_rows(df, order, chunk)
    else:
        staged = df.withColumn(chunk, F.floor(F.col(order) / F.lit(width)).cast("long"))

    within = Window.partitionBy(*keys, chunk).orderBy(order, *tiebreak)
    local = staged.withColumns({f"_nb_l_{c}": shift(c).over(within) for c in fields})

    edge_agg = F.min if direction == "next" else F.max
    edges = staged.groupBy(*keys, chunk).agg(edge_agg(F.struct(*fields)).alias("_nb_edge"))
    across = Window.partitionBy(*keys).orderBy(chunk)
    links = edges.select(
        *[F.col(k).alias(f"_nb_k{i}") for i, k in enumerate(keys)],
        F.col(chunk).alias("_nb_kc"), shift("_nb_edge").over(across).alias("_nb_link"),
    )
    # NULL keys form one group, as in the windows, so the link join is NULL-safe.
    cond = F.col(chunk) == F.col("_nb_kc")
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_nb_k{i}"))
    joined = local.join(links, cond, "left").drop("_nb_kc", *[f"_nb_k{i}" for i in range(len(keys))])
    missing = F.col(f"_nb_l_{order}").isNull()
    out = joined.withColumns(
        {
            f"{prefix}{c}": F.when(missing, F.col("_nb_link")[c]).otherwise(F.col(f"_nb_l_{c}"))
            for c in fields
        }
    )
    return out.drop(chunk, "_nb_link", *[f"_nb_l_{c}" for c in fields])


#: How two running values of a kind are joined; each ignores NULLs.
_RUNNING = {
    "max": (F.max, F.greatest),
    "min": (F.min, F.least),
    "sum": (F.sum, lambda a, b: F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)),
}


def running_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    running: dict[str, tuple[str, Column]],
    tiebreak: Sequence[str] = (),
    include_own: bool = True,
) -> DataFrame:
    """Add running values over the rows of a key, in the order of ``order`` and ``tiebreak``.

    ``running`` gives each new column's kind (``max``, ``min`` or ``sum``) and its input. Rows are
    dealt into ranges of about equal size as for ``neighbor_by_key``; each range starts with what the
    earlier ranges of the key add up to, so no task holds a whole key. A row's own value counts
    unless ``include_own`` is false. Rows without a value in ``order`` stand before all others.
    """
    keys, chunk = list(keys), "_run_chunk"
    staged = chunks_of_rows(df.withColumns({f"_run_{name}": value for name, (_, value) in running.items()}), order, chunk)
    staged = staged.withColumn(chunk, F.coalesce(chunk, F.lit(-1)))
    totals = staged.groupBy(*keys, chunk).agg(*[_RUNNING[kind][0](f"_run_{name}").alias(f"_all_{name}") for name, (kind, _) in running.items()])
    earlier = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        *[F.col(k).alias(f"_run_k{i}") for i, k in enumerate(keys)], F.col(chunk).alias("_run_kc"),
        *[_RUNNING[kind][0](f"_all_{name}").over(earlier).alias(f"_from_{name}") for name, (kind, _) in running.items()],
    )
    same = F.col(chunk) == F.col("_run_kc")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_run_k{i}"))
    within = Window.partitionBy(*keys, chunk).orderBy(order, *tiebreak).rowsBetween(Window.unboundedPreceding, 0 if include_own else -1)
    local = staged.withColumns({f"_here_{name}": _RUNNING[kind][0](f"_run_{name}").over(within) for name, (kind, _) in running.items()})
    joined = local.join(starts, same, "left")
    return joined.select(*df.columns, *[_RUNNING[kind][1](F.col(f"_from_{name}"), F.col(f"_here_{name}")).alias(name) for name, (kind, _) in running.items()])


def chunks_of_rows(df: DataFrame, order: str, out: str) -> DataFrame:
    """Number ranges of ``order`` that hold about equally many rows; a NULL is in none.

    The numbered rows are checkpointed, so every use of them sees the same ranges.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ranges = df.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), order)
    return ranges.withColumn(out, F.when(F.col(order).isNotNull(), F.spark_partition_id().cast("long"))).checkpoint()


def dense_number(
    df: DataFrame,
    order: Sequence[Column | str],
    out: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add a gap-free 0-based position in the given total order.

    The order must be total (unique) for the numbering to be deterministic.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    staged = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_dn_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_dn_id"), 33)
    local = F.col("_dn_id").bitwiseAND(F.lit((1 << 33) - 1))
    counts = staged.groupBy(part.alias("_dn_part")).agg(F.count(F.lit(1)).alias("_dn_n"))
    offsets = counts.withColumn(
        "_dn_off",
        F.sum("_dn_n").over(Window.orderBy("_dn_part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_dn_part", F.coalesce("_dn_off", F.lit(0)).cast("long").alias("_dn_off"))
    # One row per partition: its size is bounded by the partition count, not by the data.
    numbered = staged.join(F.broadcast(offsets), part == F.col("_dn_part"))
    return numbered.withColumn(out, F.col("_dn_off") + local).drop("_dn_id", "_dn_part", "_dn_off")
