"""Data protection jobs: row-level filtering, masking, column encryption and classification.

These jobs publish protected datasets and reports; they are not an access-control boundary,
since anyone who can read the source files can bypass them. Keys are arguments
and reach the functions by subqueries, so plans and logs do not show them.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.functions import crypto, masks
from opsframe.sources.tables import read_table

# Sensitivity labels of the customer feed columns: rank and label.
FEED_LABELS = {
    "customer_id": (0, "Public"), "feed": (0, "Public"), "city": (0, "Public"), "state": (0, "Public"),
    "first_name": (1, "Private"), "last_name": (1, "Private"), "zip_code": (1, "Private"),
    "address_line1": (2, "Confidential"), "address_line2": (2, "Confidential"),
    "created_at": (2, "Confidential"), "updated_at": (2, "Confidential"),
    "phone_number": (3, "Highly Confidential"),
}


def row_filter(
    df: DataFrame, users: DataFrame, login: str, enabled: bool = True,
    level: str = "level", view_name: str | None = None,
) -> DataFrame:
    """Rows at or below the login's clearance; an unlisted login sees none.

    The login's clearance is one value looked up once, so the filter is a plain predicate that
    Spark pushes into the scan. With the policy disabled every row is shown. With a view name
    the result is also published as a temporary view.
    """
    if not enabled:
        out = df
    else:
        clearance = users.filter(F.col("login") == F.lit(login)).agg(F.max("clearance")).first()[0]
        out = df.filter(F.lit(False)) if clearance is None else df.filter(F.col(level) <= F.lit(clearance))
    if view_name:
        out.createOrReplaceTempView(view_name)
        return df.sparkSession.table(view_name)
    return out


# Masks of the published customer change rows.
CUSTOMER_MASKS = {
    "email": "email",
    "first_name": "default",
    "last_name": ("partial", 1, "XXXX", 1),
    "birth_date": "default",
    "yearly_income": ("random", 10000, 20000),
}


def mask_changes(changes: DataFrame, unmask: bool = False) -> DataFrame:
    """Customer change rows with personal columns masked unless ``unmask`` is granted."""
    rows = changes.filter(F.col("op").isin("I", "U")).select(
        "change_seq", "customer_key", "email", "first_name", "last_name", "birth_date", "yearly_income")
    return masks.apply_masks(rows, CUSTOMER_MASKS, unmask)


def encrypt_columns(df: DataFrame, columns: dict[str, str], key: str | bytes, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus one randomized ciphertext column per entry of ``columns``."""
    return df.select(*keep, *[crypto.encrypt(F.col(src), key).alias(dst) for src, dst in columns.items()])


def searchable(df: DataFrame, column: str, key: str | bytes, token_key: str | bytes,
               keep: Sequence[str], prefix: str) -> DataFrame:
    """Randomized ciphertext plus a keyed equality token of one column."""
    return df.select(
        *keep,
        crypto.encrypt(F.col(column), key).alias(f"{prefix}_cipher"),
        crypto.token(F.col(column), token_key).alias(f"{prefix}_token"),
    )


def rekey(df: DataFrame, cipher: str, old_key: str | bytes, new_key: str | bytes, keep: Sequence[str]) -> DataFrame:
    """Re-encrypt under ``new_key``; rows whose ciphertext fails its integrity check are
    reported as ``damaged`` and get no new ciphertext."""
    plain = crypto.try_decrypt(F.col(cipher), old_key)
    damaged = F.col(cipher).isNotNull() & plain.isNull()
    return df.select(
        *keep,
        F.when(damaged, F.lit("damaged")).otherwise(F.lit("ok")).alias("status"),
        F.when(damaged, F.lit(None)).otherwise(crypto.encrypt(plain, new_key)).alias("new_cipher"),
    )


def classify(df: DataFrame, labels: dict[str, tuple[int, str]], max_rank: int) -> DataFrame:
    """Columns with rank <= ``max_rank``, in table order, each labelled in its metadata."""
    chosen = [c for c in df.columns if c in labels and labels[c][0] <= max_rank]
    return df.select(*[
        F.col(c).alias(c, metadata={"sensitivity_rank": labels[c][0], "sensitivity_label": labels[c][1]})
        for c in chosen
    ])


# Jobs over stored tables --------------------------------------------------------------


def fresh_key() -> str:
    """A random 32-character key (AES-256)."""
    return os.urandom(16).hex()


def mask_customer_changes(spark: SparkSession, base_dir: str, unmask: bool = False) -> DataFrame:
    """Customer change rows with personal columns masked unless unmasking is granted."""
    return mask_changes(read_table(spark, base_dir, "row_changes"), unmask)


def encrypt_feed_columns(spark: SparkSession, base_dir: str, key: str | None = None) -> DataFrame:
    """Phone numbers and last names of the feeds as randomized ciphertexts."""
    return encrypt_columns(
        read_table(spark, base_dir, "feed_customers"),
        {"phone_number": "phone_cipher", "last_name": "last_name_cipher"},
        key or fresh_key(), ["customer_id", "feed"],
    )


def searchable_encryption(
    spark: SparkSession, base_dir: str, key: str | None = None, token_key: str | None = None
) -> DataFrame:
    """Phone numbers as ciphertext plus a keyed token for lookups, joins and grouping."""
    return searchable(read_table(spark, base_dir, "feed_customers"), "phone_number",
                      key or fresh_key(), token_key or fresh_key(), ["customer_id", "feed"], "phone")


def classified_export(
    spark: SparkSession, base_dir: str, max_rank: int = 1,
    labels: dict[str, tuple[int, str]] | None = None,
) -> DataFrame:
    """Feed columns at or below a sensitivity rank, labelled in column metadata."""
    return classify(read_table(spark, base_dir, "feed_customers"), labels or FEED_LABELS, max_rank)


# Reference SQL (DuckDB) ----------------------------------------------------------------

CLASSIFIED_EXPORT_SQL = """
SELECT customer_id, feed, first_name, last_name, city, state, zip_code FROM feed_customers
"""
