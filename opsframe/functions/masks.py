"""Dynamic data masks as column expressions. NULL stays NULL under every mask."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replacement values of the default mask by type.
DEFAULT_TEXT = "xxxx"
DEFAULT_DATE = "1900-01-01"


def _keep_null(col: Column, masked: Column) -> Column:
    return F.when(col.isNull(), F.lit(None)).otherwise(masked)


def mask_email(col: Column) -> Column:
    """First character, then ``XXX@XXXX.com``."""
    return _keep_null(col, F.concat(F.substring(col, 1, 1), F.lit("XXX@XXXX.com")))


def mask_default_text(col: Column) -> Column:
    return _keep_null(col, F.lit(DEFAULT_TEXT))


def mask_default_number(col: Column) -> Column:
    return _keep_null(col, F.lit(0))


def mask_default_date(col: Column) -> Column:
    return _keep_null(col, F.lit(DEFAULT_DATE).cast("date"))


def mask_partial(col: Column, prefix: int, pad: str, suffix: int) -> Column:
    """First ``prefix`` characters, the pad, the last ``suffix``; only the pad when the text
    has at most ``prefix + suffix`` characters."""
    n = F.char_length(col)
    head = F.substring(col, 1, prefix) if prefix else F.lit("")
    tail = F.expr("''") if not suffix else F.substring(col, -suffix, suffix)
    return _keep_null(col, F.when(n <= prefix + suffix, F.lit(pad)).otherwise(F.concat(head, F.lit(pad), tail)))


def mask_random(col: Column, lo: int, hi: int, seed: int | None = None) -> Column:
    """A number in ``[lo, hi]`` that does not depend on the true value."""
    r = F.rand(seed) if seed is not None else F.rand()
    return _keep_null(col, F.lit(lo) + r * F.lit(hi - lo))


def apply_masks(df, rules: dict, unmask: bool = False):
    """Mask columns of ``df`` by rule; with ``unmask`` every value is shown unchanged.

    Rules map a column to ``"email"``, ``"default"``, ``("partial", prefix, pad, suffix)``
    or ``("random", lo, hi)``. The default mask depends on the column type: ``xxxx`` for
    text, 0 for numbers, 1900-01-01 for dates. Columns keep their types.
    """
    if unmask:
        return df
    out = []
    for field in df.schema.fields:
        name, rule = field.name, rules.get(field.name)
        col = F.col(name)
        if rule is None:
            out.append(col)
            continue
        kind = rule if isinstance(rule, str) else rule[0]
        if kind == "email":
            masked = mask_email(col)
        elif kind == "default":
            t = field.dataType.typeName()
            masked = (mask_default_date(col) if t in ("date", "timestamp", "timestamp_ntz")
                      else mask_default_text(col) if t == "string" else mask_default_number(col))
        elif kind == "partial":
            masked = mask_partial(col, rule[1], rule[2], rule[3])
        elif kind == "random":
            masked = mask_random(col, rule[1], rule[2])
        else:
            raise ValueError(f"unknown mask {kind!r} for column {name}")
        out.append(masked.cast(field.dataType).alias(name))
    return df.select(*out)
