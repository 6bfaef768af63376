"""Declared schemas of the operations tables and a Parquet table loader.

Tables are stored one Parquet dataset per table, ``<base_dir>/<name>.parquet``. Reading
through ``read_table`` keeps the plan a plain Parquet scan, so Catalyst prunes columns and
pushes filters into the reader. Declared schemas are used wherever files are read without a
self-describing footer (CSV, JSON log files, streams).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S = T.StringType()
L = T.LongType()
N = T.IntegerType()
B = T.BooleanType()

FEED_CUSTOMERS = _schema(
    ("customer_id", S), ("feed", S), ("first_name", S), ("last_name", S),
    ("phone_number", S), ("address_line1", S), ("address_line2", S), ("city", S),
    ("state", S), ("zip_code", S), ("created_at", TS), ("updated_at", TS),
)
FEED_ADDRESSES = _schema(
    ("customer_id", S), ("feed", S), ("address_line1", S), ("address_line2", S),
    ("city", S), ("state", S), ("zip_code", S),
)
RENTAL_ORDERS = _schema(
    ("order_id", L), ("customer_id", S), ("order_date", TS), ("ship_date", TS),
    ("total_cost", MONEY),
)
RENTAL_LINES = _schema(
    ("order_id", L), ("line_number", N), ("movie_id", L), ("quantity", N), ("unit_cost", MONEY),
)
DAILY_TESTS = _schema(
    ("report_date", S), ("state", S), ("positive", L), ("negative", L),
    ("total_test_results", L), ("positive_increase", L), ("negative_increase", L),
    ("total_test_results_increase", L),
)
REPORT_CATALOG = _schema(
    ("item_id", L), ("path", S), ("name", S), ("type", N), ("creation_date", TS),
    ("modified_date", TS), ("execution_time", TS), ("hidden", B),
)
REPORT_RUNS = _schema(
    ("log_entry_id", L), ("instance_name", S), ("report_id", L), ("user_name", S),
    ("request_type", N), ("format", S), ("parameters", S), ("time_start", TS), ("time_end", TS),
    ("time_data_retrieval", N), ("time_processing", N), ("time_rendering", N), ("source", N),
    ("status", S), ("byte_count", L), ("row_count", L),
)
AUDIT_ACTIONS = _schema(
    ("action_id", S), ("name", S), ("class_desc", S), ("parent_class_desc", S),
    ("containing_group_name", S),
)
AUDIT_LOG = _schema(
    ("event_time", TS), ("sequence_number", N), ("action_id", S), ("succeeded", B),
    ("session_id", N), ("server_principal_name", S), ("database_principal_name", S),
    ("server_instance_name", S), ("database_name", S), ("schema_name", S),
    ("object_name", S), ("statement", S), ("user_defined_information", S), ("host_name", S),
    ("audit_name", S), ("file_name", S),
)
OBJECT_DEPENDENCIES = _schema(
    ("dependency_id", L), ("database_name", S), ("schema_name", S), ("object_name", S), ("object_type", S), ("owner_name", S),
    ("database_chaining", B), ("referenced_database_name", S), ("referenced_schema_name", S), ("referenced_object_name", S),
    ("referenced_type", S), ("referenced_owner_name", S), ("referenced_database_chaining", B),
)
ROW_CHANGES = _schema(
    ("change_seq", L), ("txn_id", L), ("op", S), ("customer_key", L), ("first_name", S),
    ("last_name", S), ("email", S), ("birth_date", T.DateType()),
    ("children_at_home", T.ShortType()), ("cars_owned", T.ShortType()),
    ("yearly_income", MONEY), ("changed_at", TS),
)
QUERY_STATS = _schema(
    ("server_name", S), ("sampled_at", TS), ("query_hash", S), ("query_plan_hash", S),
    ("sql_handle", S), ("plan_handle", S), ("statement_start_offset", N),
    ("statement_end_offset", N), ("execution_count", L), ("total_worker_time", L),
    ("total_elapsed_time", L), ("total_logical_reads", L), ("last_execution_time", TS),
    ("batch_text", S),
)
BACKUP_HISTORY = _schema(
    ("backup_id", L), ("server_name", S), ("database_name", S), ("kind", S),
    ("is_copy_only", B), ("first_seq", L), ("last_seq", L), ("base_seq", L),
    ("started_at", TS), ("finished_at", TS), ("size_bytes", L), ("device_path", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "feed_customers": FEED_CUSTOMERS,
    "feed_addresses": FEED_ADDRESSES,
    "rental_orders": RENTAL_ORDERS,
    "rental_lines": RENTAL_LINES,
    "daily_tests": DAILY_TESTS,
    "report_catalog": REPORT_CATALOG,
    "report_runs": REPORT_RUNS,
    "audit_actions": AUDIT_ACTIONS,
    "audit_log": AUDIT_LOG,
    "object_dependencies": OBJECT_DEPENDENCIES,
    "row_changes": ROW_CHANGES,
    "query_stats": QUERY_STATS,
    "backup_history": BACKUP_HISTORY,
}

#: The change feed over a change of columns: ``cars_owned`` was dropped, ``age`` added.
ROW_CHANGES_EVOLVED = T.StructType([*ROW_CHANGES.fields, T.StructField("age", N)])

# Payload columns of the customer change feed, in table order.
CUSTOMER_PAYLOAD = [
    "first_name", "last_name", "email", "birth_date", "children_at_home", "cars_owned",
    "yearly_income",
]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one stored table; known tables are read with their declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_across_schemas(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """Parquet files written before and after changes of a table's columns, as one table.

    Columns are matched by name, and those that a file lacks are NULL for its rows. ``schema`` holds
    the columns of all layouts, so it also holds where the files have only some of them.
    """
    rows = spark.read.option("mergeSchema", True).parquet(*paths)
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])
