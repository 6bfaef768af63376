"""Row changes as DataFrame transforms: insert with defaults, update, delete, truncate and
reload, schema evolution and constraint checks.

Parquet tables accept no UPDATE or DELETE, so each change returns the new table content; the
caller writes it to a new location (never over the files it is reading).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.sources.sinks import overwrite_mode


def insert_with_defaults(target: DataFrame, rows: DataFrame, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Append ``rows``; target columns they lack take their default, else NULL."""
    defaults = defaults or {}
    filled = rows
    for field in target.schema.fields:
        if field.name not in rows.columns:
            value = defaults.get(field.name, F.lit(None))
            filled = filled.withColumn(field.name, value.cast(field.dataType))
    return target.unionByName(filled.select(*[F.col(f.name).cast(f.dataType) for f in target.schema.fields]))


def update_rows(df: DataFrame, assignments: dict[str, Column], where: Column) -> DataFrame:
    """Assign new values where ``where`` is true; every assignment reads the old row."""
    hit = F.coalesce(where, F.lit(False))
    return df.select(*[
        F.when(hit, assignments[c].cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
        if c in assignments else F.col(c)
        for c in df.columns
    ])


def delete_rows(df: DataFrame, where: Column) -> DataFrame:
    """Remove rows where ``where`` is true; rows where it is false or NULL remain."""
    return df.filter(~F.coalesce(where, F.lit(False)))


def evolve_schema(df: DataFrame, add: dict[str, str] | None = None, drop: Sequence[str] = ()) -> DataFrame:
    """Add NULL-filled columns of the given types and drop columns."""
    out = df.drop(*drop)
    return out.withColumns({name: F.lit(None).cast(t) for name, t in (add or {}).items()})


def truncate_reload(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Empty a landing table, then load ``rows``; repeating a failed load gives the same table.

    Emptying overwrites the table with zero rows, which works for managed and external
    (located) tables alike; the load then overwrites again, so a rerun never doubles rows.
    All partitions of a partitioned table are replaced, whatever the session's default is.
    """
    target = spark.table(table)
    with overwrite_mode(spark, "static"):
        spark.createDataFrame([], target.schema).write.insertInto(table, overwrite=True)
        rows.select(*target.columns).write.insertInto(table, overwrite=True)
    return spark.table(table)


def check_constraints(
    df: DataFrame,
    key: Sequence[str],
    not_null: Sequence[str],
    max_len: dict[str, int],
) -> DataFrame:
    """One row per check: ``check, column, violations``; checks without violations show 0.

    ``duplicate_key`` counts every row whose key occurs more than once. The key counts are a
    partial aggregate, so a key repeated many times never lands whole in one task.
    """
    dup = (
        df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("v"))
        .select(F.lit("duplicate_key").alias("check"), F.lit(",".join(key)).alias("column"),
                F.col("v").cast("bigint").alias("violations"))
    )
    checks = [F.struct(F.lit("not_null").alias("check"), F.lit(c).alias("column"),
                       F.count_if(F.col(c).isNull()).alias("violations")) for c in not_null]
    checks += [F.struct(F.lit("max_length").alias("check"), F.lit(c).alias("column"),
                        F.count_if(F.char_length(F.col(c)) > n).alias("violations")) for c, n in max_len.items()]
    per_column = df.agg(F.array(*checks).alias("c")).select(F.inline("c"))
    return dup.unionByName(per_column)


def quarantine(
    df: DataFrame, key: Sequence[str], not_null: Sequence[str], max_len: dict[str, int]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(clean, violating)`` by the same checks as ``check_constraints``."""
    dups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).drop("_n")
    bad = F.lit(False)
    for c in not_null:
        bad = bad | F.col(c).isNull()
    for c, n in max_len.items():
        bad = bad | F.coalesce(F.char_length(F.col(c)) > n, F.lit(False))
    named = dups.select(*[F.col(c).alias(f"_dup_{c}") for c in key], F.lit(True).alias("_dup"))
    # NULL keys repeat each other, as they do in the counts.
    same = [F.col(c).eqNullSafe(F.col(f"_dup_{c}")) for c in key]
    marked = df.join(named, same, "left").withColumn("_bad", bad | F.coalesce(F.col("_dup"), F.lit(False)))
    cols = df.columns
    return marked.filter(~F.col("_bad")).select(*cols), marked.filter(F.col("_bad")).select(*cols)
