import contextlib
import io

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from opsframe.functions import crypto
from opsframe.plans import protection as pr
from tests.oracle import assert_matches

# Keys below are made up for the tests.
KEY = "0123456789abcdef0123456789abcdef"
OTHER = "fedcba9876543210fedcba9876543210"


def test_classified_export_matches_and_carries_labels(spark, sf001):
    df = pr.classified_export(spark, sf001)
    assert_matches(df, sf001, pr.CLASSIFIED_EXPORT_SQL)
    assert df.schema["phone_number" if "phone_number" in df.columns else "zip_code"].metadata["sensitivity_label"] == "Private"


def test_encryption_laws(spark, sf001):
    feeds = spark.read.parquet(f"{sf001}/feed_customers.parquet")
    enc = pr.encrypt_columns(feeds, {"phone_number": "c"}, KEY, ["customer_id", "phone_number"])
    back = enc.select("phone_number", crypto.decrypt(F.col("c"), KEY).alias("p"))
    assert back.filter(~F.col("phone_number").eqNullSafe(F.col("p"))).count() == 0
    assert enc.filter(F.col("phone_number").isNull() != F.col("c").isNull()).count() == 0
    same = spark.createDataFrame([("555-0100",), ("555-0100",)], "p string")
    a, b = [r.c for r in same.select(crypto.encrypt(F.col("p"), KEY).alias("c")).collect()]
    assert a != b
    wrong = enc.filter(F.col("c").isNotNull()).select(crypto.try_decrypt(F.col("c"), OTHER).alias("x"))
    assert wrong.filter(F.col("x").isNotNull()).count() == 0


def test_keys_do_not_stand_in_plans(spark, sf001):
    df = pr.encrypt_feed_columns(spark, sf001, KEY)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(True)
    plan = buf.getvalue()
    assert "aes" in plan
    assert KEY not in plan
    assert KEY.encode().hex() not in plan.lower()


def test_tokens_match_hmac_and_support_lookup(spark, sf001):
    df = pr.searchable(spark.read.parquet(f"{sf001}/feed_customers.parquet"), "phone_number",
                       KEY, OTHER, ["customer_id", "phone_number"], "phone")
    row = df.filter(F.col("phone_number").isNotNull()).first()
    assert bytes(row.phone_token) == crypto.token_of(row.phone_number, OTHER)
    hits = df.filter(F.col("phone_token") == F.lit(crypto.token_of(row.phone_number, OTHER)))
    assert hits.filter(F.col("phone_number") != row.phone_number).count() == 0
    assert hits.count() == df.filter(F.col("phone_number") == row.phone_number).count()
    groups = df.groupBy("phone_token").agg(F.count_distinct("phone_number").alias("n"))
    assert groups.filter(F.col("n") > 1).count() == 0


def test_rekey_reports_damage(spark):
    rows = spark.createDataFrame([("1", "555-0101"), ("7", "555-0107"), ("8", None)], "id string, phone string")
    enc = rows.select("id", "phone", crypto.encrypt(F.col("phone"), KEY).alias("c"))
    broken = enc.withColumn("c", F.when(F.col("id") == "7", F.concat(F.substring("c", 1, 20), F.lit(b"\x00" * 20))).otherwise(F.col("c")))
    out = {r.id: r for r in pr.rekey(broken, "c", KEY, OTHER, ["id", "phone"]).collect()}
    assert out["7"].status == "damaged" and out["7"].new_cipher is None
    assert out["8"].status == "ok" and out["8"].new_cipher is None
    got = spark.createDataFrame([(out["1"].new_cipher,)], "c binary").select(crypto.decrypt(F.col("c"), OTHER)).first()[0]
    assert got == "555-0101"


def test_row_filter_levels(spark):
    data = spark.createDataFrame([(10000 + i, lvl) for i, lvl in enumerate([2] * 5 + [3, 3, 1] + [3] * 6 + [0] * 6)], "id int, level int")
    users = spark.createDataFrame([("u3", 3), ("u2", 2), ("u1", 1), ("u0", 0)], "login string, clearance int")
    counts = [pr.row_filter(data, users, u).count() for u in ("u3", "u2", "u1", "u0", "owner")]
    assert counts == [20, 12, 7, 6, 0]
    assert pr.row_filter(data, users, "owner", enabled=False, view_name="visible_rows").count() == 20
    assert spark.table("visible_rows").count() == 20


def test_masks(spark, sf001):
    out = pr.mask_customer_changes(spark, sf001)
    rows = out.collect()
    assert all(r.email is None or r.email.endswith("XXX@XXXX.com") for r in rows)
    assert all(r.yearly_income is None or 10000 <= r.yearly_income <= 20000 for r in rows)
    assert all(r.first_name in (None, "xxxx") for r in rows)
    small = spark.createDataFrame([("Al",), ("Smith",), (None,)], "n string")
    from opsframe.functions.masks import mask_partial
    assert [r[0] for r in small.select(mask_partial(F.col("n"), 1, "XXXX", 1)).collect()] == ["XXXX", "SXXXXh", None]
    plain = pr.mask_customer_changes(spark, sf001, unmask=True)
    assert plain.count() == out.count()


def test_rule_masks_keep_types_and_nulls(spark):
    from opsframe.functions.masks import apply_masks

    # Made-up personal data for the test.
    df = spark.createDataFrame(
        [("ann@example.com", "Ann", 41, "2001-02-03"), (None, None, None, None)],
        "email string, name string, age int, born string",
    ).withColumn("born", F.col("born").cast("date"))
    out = apply_masks(df, {"email": "email", "name": "default", "age": "default", "born": "default"})
    rows = out.collect()
    assert tuple(rows[0]) == ("aXXX@XXXX.com", "xxxx", 0, __import__("datetime").date(1900, 1, 1))
    assert tuple(rows[1]) == (None, None, None, None)
    assert out.schema == df.schema
    assert apply_masks(df, {"email": "email"}, unmask=True).collect() == df.collect()
