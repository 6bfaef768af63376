"""Running totals over the whole of a large table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opsframe.session import ensure_checkpoint_dir


def running_totals(df: DataFrame, order: list[str], totals: dict[str, Column]) -> DataFrame:
    """Add, under each name in ``totals``, the sum of its values over all rows before this one.

    ``order`` must tell all rows apart. Rows are dealt by range of ``order``, each range is summed
    on its own, and the ranges' sums (one row for each task) are added up and joined back.
    """
    ensure_checkpoint_dir(df.sparkSession)
    dealt = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    staged = dealt.withColumns({f"_{name}": value for name, value in totals.items()}).checkpoint()
    sums = staged.groupBy("_range").agg(*[F.sum(f"_{name}").alias(f"_all_{name}") for name in totals])
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_range", *[F.coalesce(F.sum(f"_all_{name}").over(earlier), F.lit(0)).alias(f"_start_{name}") for name in totals])
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    added = {name: F.col(f"_start_{name}") + F.coalesce(F.sum(f"_{name}").over(within), F.lit(0)) for name in totals}
    return staged.join(F.broadcast(starts), "_range").withColumns(added).select(*df.columns, *totals)
