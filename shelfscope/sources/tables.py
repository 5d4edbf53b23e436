"""Relational tables of the consumer app and the survey, stored as Parquet.

``read_table`` scans one table of a folder; ``APP_SCHEMAS`` declares the seven app tables; and
``create_tables`` creates any that are absent, leaving existing ones untouched.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` of folder ``root``; filters and projections push into the scan."""
    return spark.read.parquet(table_path(root, name))


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


_L, _I, _S, _D, _B, _X, _TS = (
    T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.BooleanType(), T.BinaryType(), T.TimestampType(),
)

APP_SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(
        ("user_id", _L, False), ("role", _S, False), ("sub_role", _S, True), ("display_name", _S, False),
        ("email", _S, False), ("password_hash", _S, False), ("display_pic", _X, True), ("favourite_drink", _S, True),
        ("home_latitude", _D, True), ("home_longitude", _D, True), ("created_at", _TS, True), ("updated_at", _TS, True),
    ),
    "outlets": _schema(
        ("outlet_id", _L, False), ("name", _S, False), ("owner_id", _L, True), ("display_pic", _X, True),
        ("outlet_type", _S, False), ("latitude", _D, True), ("longitude", _D, True), ("is_mapped", _B, True),
        ("contact_info", _S, True), ("created_at", _TS, True), ("updated_at", _TS, True),
    ),
    "brands": _schema(("brand_id", _L, False), ("name", _S, False), ("category", _S, False)),
    "outlet_brands": _schema(
        ("outlet_id", _L, False), ("brand_id", _L, False), ("stock_status", _S, False), ("last_updated", _TS, True),
    ),
    "user_interactions": _schema(
        ("interaction_id", _L, False), ("user_id", _L, True), ("brand_id", _L, True), ("outlet_id", _L, True),
        ("action", _S, False), ("timestamp", _TS, True),
    ),
    "favourite_outlets": _schema(
        ("user_id", _L, False), ("outlet_id", _L, False), ("rating", _I, True), ("last_visited", _TS, True),
    ),
    "outlet_ratings": _schema(
        ("rating_id", _L, False), ("outlet_id", _L, True), ("user_id", _L, True), ("rating", _I, False),
        ("comment", _S, True), ("timestamp", _TS, True),
    ),
}

# Keys the app database declares: primary keys, unique columns, required columns and references.
PRIMARY_KEYS = {
    "users": ["user_id"],
    "outlets": ["outlet_id"],
    "brands": ["brand_id"],
    "outlet_brands": ["outlet_id", "brand_id"],
    "user_interactions": ["interaction_id"],
    "favourite_outlets": ["user_id", "outlet_id"],
    "outlet_ratings": ["rating_id"],
}
UNIQUE_COLUMNS = {"users": ["display_name", "email"], "brands": ["name"]}
REQUIRED_COLUMNS = {
    "users": ["role", "display_name", "email", "password_hash"],
    "outlets": ["name", "outlet_type"],
    "brands": ["name", "category"],
    "outlet_brands": ["stock_status"],
    "user_interactions": ["action"],
    "outlet_ratings": ["rating"],
}
REFERENCES = {
    "outlets": [("owner_id", "users", "user_id")],
    "outlet_brands": [("outlet_id", "outlets", "outlet_id"), ("brand_id", "brands", "brand_id")],
    "user_interactions": [
        ("user_id", "users", "user_id"), ("outlet_id", "outlets", "outlet_id"), ("brand_id", "brands", "brand_id"),
    ],
    "favourite_outlets": [("user_id", "users", "user_id"), ("outlet_id", "outlets", "outlet_id")],
    "outlet_ratings": [("outlet_id", "outlets", "outlet_id"), ("user_id", "users", "user_id")],
}


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def create_tables(spark: SparkSession, root: str, schemas: dict[str, T.StructType] = APP_SCHEMAS) -> list[str]:
    """Create every app table that is absent under ``root`` as an empty Parquet table.

    Existing tables are never rewritten. Returns the names of the tables created.
    """
    created = []
    for name, schema in schemas.items():
        path = table_path(root, name)
        if not table_exists(spark, path):
            spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
            created.append(name)
    return created


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write the next version of a table to a new path; an existing path is never overwritten."""
    df.write.mode("errorifexists").parquet(path)


def append_new(df: DataFrame, path: str, key: str) -> int:
    """Append the rows of ``df`` whose ``key`` is not yet in the table at ``path``; returns rows added.

    Rerunning with the same rows adds nothing, so a retried or restarted load is idempotent.
    """
    spark = df.sparkSession
    pending = df
    if table_exists(spark, path):
        pending = df.join(spark.read.parquet(path).select(key), key, "left_anti")
    pending = pending.cache()
    n = pending.count()
    if n:
        pending.write.mode("append").parquet(path)
    pending.unpersist()
    return n
