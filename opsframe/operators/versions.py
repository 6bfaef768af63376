"""System-versioned history as one DataFrame of versions with half-open validity periods.

A version table has key and payload columns, the sequence number of the change that opened
the version, ``valid_from``, ``valid_to`` and ``is_current``. Periods are ``[valid_from,
valid_to)``; the open version of a key ends at 9999-12-31 23:59:59.999999. A delete closes
the key's version and opens none.

Versions are built with ``neighbor_by_key``: each change's period ends at the change time
of the key's next change, found without gathering a key's whole history in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsframe.operators.changes import join_on_key
from opsframe.operators.sequence import neighbor_by_key

# End of an open validity period.
OPEN_END = "9999-12-31 23:59:59.999999"


def open_end() -> Column:
    return F.lit(OPEN_END).cast("timestamp_ntz")


def build_versions(
    changes: DataFrame,
    key: str,
    cols: Sequence[str],
    seq: str = "change_seq",
    op: str = "op",
    at: str = "changed_at",
    keep_closing_op: bool = False,
) -> DataFrame:
    """One version per ``I`` or ``U`` change; ``valid_to`` is the next change's time.

    With ``keep_closing_op`` the op of the change that closed the version is kept as
    ``closed_by`` (NULL for open versions).
    """
    linked = neighbor_by_key(
        changes.select(key, *cols, seq, op, at), [key], seq, [at, op], "next", prefix="_next_"
    )
    out = linked.filter(F.col(op).isin("I", "U")).select(
        key,
        *cols,
        seq,
        F.col(at).alias("valid_from"),
        F.coalesce(F.col(f"_next_{at}"), open_end()).alias("valid_to"),
        F.col(f"_next_{seq}").isNull().alias("is_current"),
        F.col(f"_next_{op}").alias("closed_by"),
    )
    return out if keep_closing_op else out.drop("closed_by")


def apply_versions(
    versions: DataFrame,
    batch: DataFrame,
    key: str,
    cols: Sequence[str],
    track: bool = True,
    seq: str = "change_seq",
    op: str = "op",
    at: str = "changed_at",
    check_order: bool = True,
) -> DataFrame:
    """Apply a batch of newer changes to a version table.

    Only keys present in the batch are rewritten: their open version is closed at the time
    of the key's first batch change, and the batch's own changes become new versions. Every
    other version passes through unchanged. With ``track`` off only current versions are
    returned, as a table without history.

    A change older than a key's latest version would have to be inserted inside the
    history; with ``check_order`` such a batch is refused (rebuild with ``build_versions``).
    """
    if check_order:
        newest = versions.groupBy(key).agg(F.max(seq).alias("_newest"))
        oldest = batch.groupBy(key).agg(F.min(seq).alias("_oldest"))
        late = join_on_key(oldest, newest, key, "inner").filter(F.col("_oldest") <= F.col("_newest"))
        if late.limit(1).count():
            raise ValueError("the batch holds changes older than existing versions; rebuild the history")
    batch_keys = batch.select(key).distinct()
    untouched = join_on_key(versions, batch_keys, key, "left_anti")
    touched = join_on_key(versions, batch_keys, key, "left_semi")
    first = batch.groupBy(key).agg(F.min(F.struct(seq, at)).alias("_first"))
    closed = join_on_key(touched, first, key, "left").select(
        key,
        *cols,
        seq,
        "valid_from",
        F.when(F.col("is_current"), F.col(f"_first.{at}")).otherwise(F.col("valid_to")).alias(
            "valid_to"
        ),
        F.lit(False).alias("is_current"),
    )
    fresh = build_versions(batch, key, cols, seq, op, at)
    columns = [key, *cols, seq, "valid_from", "valid_to", "is_current"]
    result = untouched.select(*columns).unionByName(closed).unionByName(fresh.select(*columns))
    return result if track else result.filter(F.col("is_current"))


def versions_as_of(versions: DataFrame, at: Column) -> DataFrame:
    """Versions valid at one moment (zero-length versions never are)."""
    return versions.filter(
        (F.col("valid_from") <= at) & (F.col("valid_to") > at)
        & (F.col("valid_from") < F.col("valid_to"))
    )


def versions_between(versions: DataFrame, lo: Column, hi: Column) -> DataFrame:
    """Versions valid at any moment of the closed range ``[lo, hi]``."""
    return versions.filter(
        (F.col("valid_from") <= hi) & (F.col("valid_to") > lo)
        & (F.col("valid_from") < F.col("valid_to"))
    )


def purge_history(versions: DataFrame, before: Column, tracking: bool) -> DataFrame:
    """Drop closed versions that ended before ``before``; refused while tracking is on."""
    if tracking:
        raise ValueError("history tracking is on: turn it off before purging history rows")
    return versions.filter(F.col("is_current") | (F.col("valid_to") >= before))


def ledger_entries(versions: DataFrame, key: str, seq: str = "change_seq") -> DataFrame:
    """Opening (``INSERT``) and closing (``DELETE``) entry of each version.

    Needs ``closed_by`` from ``build_versions(..., keep_closing_op=True)``; ``by_delete``
    marks closings caused by a delete.
    """
    entry = "struct<operation:string,at:timestamp_ntz,by_delete:boolean>"
    opening = F.struct(
        F.lit("INSERT").alias("operation"), F.col("valid_from").alias("at"),
        F.lit(False).alias("by_delete"),
    ).cast(entry)
    closing = F.when(
        ~F.col("is_current"),
        F.struct(
            F.lit("DELETE").alias("operation"), F.col("valid_to").alias("at"),
            (F.col("closed_by") == "D").alias("by_delete"),
        ),
    ).cast(entry)
    both = F.filter(F.array(opening, closing), lambda e: e.isNotNull())
    return versions.select(key, seq, F.explode(both).alias("_e")).select(key, seq, "_e.*")


def evolve_versions(
    current: DataFrame,
    history: DataFrame,
    add: dict[str, str] | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add NULL columns and drop columns on current and history rows alike, then combine.

    The two parts must end with the same schema; otherwise the combination is refused.
    """
    add = add or {}

    def change(df: DataFrame) -> DataFrame:
        df = df.drop(*drop)
        return df.withColumns({n: F.lit(None).cast(t) for n, t in add.items()})

    cur, hist = change(current), change(history)
    if cur.schema.simpleString() != hist.schema.simpleString():
        raise ValueError(
            f"current and history schemas differ: {cur.schema.simpleString()} vs "
            f"{hist.schema.simpleString()}"
        )
    return cur.unionByName(hist)
