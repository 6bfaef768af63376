"""Jobs over the customer change feed: committed changes, versioned history and state.

The change feed (``row_changes``) holds row changes and transaction end records. Every job
starts from the committed changes: row changes of transactions with a commit record and no
rollback record, each change once, ordered by ``change_seq`` rather than file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.functions.dates import day, ts, years_crossed
from opsframe.operators import changes as ch
from opsframe.operators import versions as vs
from opsframe.operators.sequence import neighbor_by_key
from opsframe.sources.tables import CUSTOMER_PAYLOAD, read_table

KEY = "customer_key"
VERSION_COLUMNS = [KEY, *CUSTOMER_PAYLOAD, "change_seq", "valid_from", "valid_to", "is_current"]
STATE_COLUMNS = [KEY, *CUSTOMER_PAYLOAD, "change_seq"]

# Default split point between existing history and a new batch of changes.
DEFAULT_CUT = 1_000_000_010_000


def committed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Committed row changes of the customer change feed, once each."""
    return ch.committed_changes(read_table(spark, base_dir, "row_changes"))


def versions(spark: SparkSession, base_dir: str, keep_closing_op: bool = False) -> DataFrame:
    """Versions of the customer table built from its committed changes."""
    return vs.build_versions(
        committed(spark, base_dir), KEY, CUSTOMER_PAYLOAD, keep_closing_op=keep_closing_op
    )


def temporal_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versioned customer table: current and history rows with half-open periods."""
    return versions(spark, base_dir).select(*VERSION_COLUMNS)


def temporal_apply(
    spark: SparkSession, base_dir: str, cut: int = DEFAULT_CUT, track: bool = True
) -> DataFrame:
    """Apply the committed changes after ``cut`` to the history built from those up to it."""
    changes = committed(spark, base_dir)
    existing = vs.build_versions(changes.filter(F.col("change_seq") <= cut), KEY, CUSTOMER_PAYLOAD)
    batch = changes.filter(F.col("change_seq") > cut)
    return vs.apply_versions(existing, batch, KEY, CUSTOMER_PAYLOAD, track).select(*VERSION_COLUMNS)


def temporal_as_of(spark: SparkSession, base_dir: str, at: str = "2024-07-01 00:00:00") -> DataFrame:
    """The customer table as it stood at one moment."""
    return vs.versions_as_of(versions(spark, base_dir), ts(at)).select(*VERSION_COLUMNS)


def temporal_between(
    spark: SparkSession,
    base_dir: str,
    lo: str = "2024-06-01 00:00:00",
    hi: str = "2024-06-30 23:59:59",
) -> DataFrame:
    """All versions valid at any moment of the closed range ``[lo, hi]``."""
    return vs.versions_between(versions(spark, base_dir), ts(lo), ts(hi)).select(*VERSION_COLUMNS)


def temporal_purge(
    spark: SparkSession, base_dir: str, before: str = "2024-07-01 00:00:00"
) -> DataFrame:
    """Discard history versions closed before ``before``; tracking is switched off first."""
    return vs.purge_history(versions(spark, base_dir), ts(before), tracking=False).select(
        *VERSION_COLUMNS
    )


def temporal_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opening and closing ledger entries of every version."""
    return vs.ledger_entries(versions(spark, base_dir, keep_closing_op=True), KEY)


def temporal_evolve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add ``commute_distance`` and drop ``cars_owned`` on current and history rows alike."""
    table = versions(spark, base_dir).select(*VERSION_COLUMNS)
    current = table.filter(F.col("is_current"))
    history = table.filter(~F.col("is_current"))
    return vs.evolve_versions(current, history, add={"commute_distance": "string"}, drop=["cars_owned"])


def income_change_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Old and new yearly income of every committed update, also when unchanged."""
    linked = neighbor_by_key(
        committed(spark, base_dir).select(KEY, "change_seq", "op", "changed_at", "yearly_income"),
        [KEY], "change_seq", ["yearly_income", "op"], "prev", prefix="_prev_",
    )
    return linked.filter(F.col("op") == "U").select(
        KEY,
        "change_seq",
        "changed_at",
        F.when(F.col("_prev_op") == "D", F.lit(None)).otherwise(F.col("_prev_yearly_income"))
        .cast("decimal(19,4)").alias("old_income"),
        F.col("yearly_income").alias("new_income"),
    )


def committed_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row changes of committed transactions, once each, as stored."""
    return committed(spark, base_dir)


def change_guard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Committed changes of transactions that hold no delete."""
    kept, _rejected = ch.guard_transactions(committed(spark, base_dir), F.col("op") == "D")
    return kept


def rejected_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions refused by ``change_guard`` because they hold a delete."""
    _kept, rejected = ch.guard_transactions(committed(spark, base_dir), F.col("op") == "D")
    return rejected


def current_state_merge(spark: SparkSession, base_dir: str, cut: int = DEFAULT_CUT) -> DataFrame:
    """Merge the committed changes after ``cut`` into the state as of ``cut``."""
    changes = committed(spark, base_dir)
    target = ch.state_at(changes.filter(F.col("change_seq") <= cut), KEY, CUSTOMER_PAYLOAD)
    batch = changes.filter(F.col("change_seq") > cut)
    return ch.merge_batch(target, batch, KEY, CUSTOMER_PAYLOAD).select(*STATE_COLUMNS)


def snapshot_replay(
    spark: SparkSession, base_dir: str, until: str = "2024-07-01 00:00:00"
) -> DataFrame:
    """The customer table restored to ``until`` from the change log."""
    return ch.state_at(committed(spark, base_dir), KEY, CUSTOMER_PAYLOAD, ts(until)).select(
        *STATE_COLUMNS
    )


def snapshot_diff(
    spark: SparkSession,
    base_dir: str,
    t1: str = "2024-04-01 00:00:00",
    t2: str = "2024-10-01 00:00:00",
) -> DataFrame:
    """Change table from the snapshot at ``t1`` to the snapshot at ``t2``."""
    changes = committed(spark, base_dir)
    base = ch.state_at(changes, KEY, CUSTOMER_PAYLOAD, ts(t1)).drop("change_seq")
    current = ch.state_at(changes, KEY, CUSTOMER_PAYLOAD, ts(t2)).drop("change_seq")
    return ch.diff_states(base, current, KEY, CUSTOMER_PAYLOAD)


def customer_ages(spark: SparkSession, base_dir: str, as_of: str = "2025-01-01") -> DataFrame:
    """Age in calendar years of every current customer at ``as_of``."""
    state = ch.state_at(committed(spark, base_dir), KEY, CUSTOMER_PAYLOAD)
    return state.select(KEY, "birth_date", years_crossed(F.col("birth_date"), day(as_of)).alias("age"))


# Reference SQL (DuckDB) ----------------------------------------------------------------

_PAYLOAD_SQL = ", ".join(CUSTOMER_PAYLOAD)

COMMITTED_SQL = """
WITH ends AS (
  SELECT txn_id FROM row_changes WHERE op IN ('C', 'R') GROUP BY txn_id
  HAVING bool_or(op = 'C') AND NOT bool_or(op = 'R')
),
committed AS (
  SELECT DISTINCT * FROM row_changes
  WHERE op IN ('I', 'U', 'D') AND txn_id IN (SELECT txn_id FROM ends)
)
"""

_VERSIONS_SQL = COMMITTED_SQL + f""",
linked AS (
  SELECT *, lead(changed_at) OVER w AS next_at, lead(change_seq) OVER w AS next_seq,
         lead(op) OVER w AS next_op
  FROM committed WINDOW w AS (PARTITION BY customer_key ORDER BY change_seq)
),
versions AS (
  SELECT customer_key, {_PAYLOAD_SQL}, change_seq, changed_at AS valid_from,
         coalesce(next_at, TIMESTAMP '9999-12-31 23:59:59.999999') AS valid_to,
         next_seq IS NULL AS is_current, next_op
  FROM linked WHERE op IN ('I', 'U')
)
"""

_VERSION_COLS_SQL = f"customer_key, {_PAYLOAD_SQL}, change_seq, valid_from, valid_to, is_current"

TEMPORAL_BUILD_SQL = _VERSIONS_SQL + f"SELECT {_VERSION_COLS_SQL} FROM versions"

TEMPORAL_APPLY_SQL = TEMPORAL_BUILD_SQL

TEMPORAL_AS_OF_SQL = _VERSIONS_SQL + f"""
SELECT {_VERSION_COLS_SQL} FROM versions
WHERE valid_from <= TIMESTAMP '2024-07-01 00:00:00'
  AND valid_to > TIMESTAMP '2024-07-01 00:00:00' AND valid_from < valid_to
"""

TEMPORAL_BETWEEN_SQL = _VERSIONS_SQL + f"""
SELECT {_VERSION_COLS_SQL} FROM versions
WHERE valid_from <= TIMESTAMP '2024-06-30 23:59:59'
  AND valid_to > TIMESTAMP '2024-06-01 00:00:00' AND valid_from < valid_to
"""

TEMPORAL_PURGE_SQL = _VERSIONS_SQL + f"""
SELECT {_VERSION_COLS_SQL} FROM versions
WHERE is_current OR valid_to >= TIMESTAMP '2024-07-01 00:00:00'
"""

TEMPORAL_LEDGER_SQL = _VERSIONS_SQL + """
SELECT customer_key, change_seq, 'INSERT' AS operation, valid_from AS "at", false AS by_delete
FROM versions
UNION ALL
SELECT customer_key, change_seq, 'DELETE', valid_to, next_op = 'D' FROM versions WHERE NOT is_current
"""

TEMPORAL_EVOLVE_SQL = _VERSIONS_SQL + """
SELECT customer_key, first_name, last_name, email, birth_date, children_at_home, yearly_income,
       change_seq, valid_from, valid_to, is_current, CAST(NULL AS VARCHAR) AS commute_distance
FROM versions
"""

INCOME_CHANGE_AUDIT_SQL = COMMITTED_SQL + """
SELECT customer_key, change_seq, changed_at,
       CASE WHEN prev_op = 'D' THEN NULL ELSE prev_income END AS old_income,
       yearly_income AS new_income
FROM (
  SELECT *, lag(yearly_income) OVER w AS prev_income, lag(op) OVER w AS prev_op
  FROM committed WINDOW w AS (PARTITION BY customer_key ORDER BY change_seq)
) WHERE op = 'U'
"""

COMMITTED_CHANGES_SQL = COMMITTED_SQL + "SELECT * FROM committed"

CHANGE_GUARD_SQL = COMMITTED_SQL + """
SELECT * FROM committed
WHERE txn_id NOT IN (SELECT txn_id FROM committed WHERE op = 'D')
"""


def _state_sql(until: str | None) -> str:
    where = f"WHERE changed_at <= TIMESTAMP '{until}'" if until else ""
    return f"""
  SELECT customer_key, {_PAYLOAD_SQL}, change_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY change_seq DESC) AS rn
    FROM committed {where}
  ) WHERE rn = 1 AND op <> 'D'
"""


CURRENT_STATE_MERGE_SQL = COMMITTED_SQL + _state_sql(None)

SNAPSHOT_REPLAY_SQL = COMMITTED_SQL + _state_sql("2024-07-01 00:00:00")

_DIFF_SAME = " AND ".join(f"b.{c} IS NOT DISTINCT FROM c.{c}" for c in CUSTOMER_PAYLOAD)

SNAPSHOT_DIFF_SQL = COMMITTED_SQL + f""",
base AS ({_state_sql("2024-04-01 00:00:00")}),
cur AS ({_state_sql("2024-10-01 00:00:00")})
SELECT coalesce(c.customer_key, b.customer_key) AS customer_key,
       {", ".join(f"c.{c}" for c in CUSTOMER_PAYLOAD)},
       CASE WHEN b.present IS NULL THEN 'I' WHEN c.present IS NULL THEN 'D' ELSE 'U' END
         AS change
FROM (SELECT *, true AS present FROM base) b
FULL OUTER JOIN (SELECT *, true AS present FROM cur) c
  ON b.customer_key IS NOT DISTINCT FROM c.customer_key
WHERE b.present IS NULL OR c.present IS NULL OR NOT ({_DIFF_SAME})
"""

CUSTOMER_AGES_SQL = COMMITTED_SQL + f"""
SELECT customer_key, birth_date, CAST(year(DATE '2025-01-01') - year(birth_date) AS INTEGER) AS age
FROM ({_state_sql(None)})
"""

REJECTED_TRANSACTIONS_SQL = COMMITTED_SQL + """
SELECT DISTINCT txn_id FROM committed WHERE op = 'D'
"""
