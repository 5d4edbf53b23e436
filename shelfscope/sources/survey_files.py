"""Raw survey export CSV files in, clean survey tables out.

``read_export_csv`` turns a folder of raw export files into the lines table the cleaning
operators take (``export_id``, ``line_no``, ``c01``..``c36``). Every value is read as text with
a positional schema, so repeated header names such as ``Others`` cannot collide. Spark's header
option drops the first line of every file (the grouping banner) even when a file is split
across tasks; the first record left in each file is its header. Line numbers are not exposed by
the CSV reader, so ``line_no`` is 2 for a header and otherwise an increasing number from 3 that
keeps the file's order and is unique within the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.constants import BRAND_COLUMNS, DISPLAY_COLUMNS, EXPORT_FIELDS, FLAG_COLUMNS, PACKAGE_COLUMNS
from shelfscope.functions.text import missing_to_null
from shelfscope.operators.features import coerce_indicators


def export_schema(n_fields: int = EXPORT_FIELDS) -> T.StructType:
    return T.StructType([T.StructField(f"c{i:02d}", T.StringType(), True) for i in range(1, n_fields + 1)])


def read_export_csv(spark: SparkSession, path: str, n_fields: int = EXPORT_FIELDS, multi_line: bool = False) -> DataFrame:
    """Raw export CSV files as export lines, banner dropped and each file's own header marked with line_no 2.

    ``multi_line`` allows quoted values with line breaks, at the cost of reading each file in one task.
    """
    schema = export_schema(n_fields)
    rows = (
        spark.read.schema(schema).option("header", True).option("enforceSchema", True).option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
        .select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
                F.monotonically_increasing_id().alias("_at"))
    )
    headers = rows.groupBy("_file").agg(F.min(F.when(F.col("_block") == 0, F.col("_at"))).alias("_header"))
    return rows.join(headers, "_file").select(
        F.xxhash64("_file").alias("export_id"),
        F.when(F.col("_at") == F.col("_header"), 2).otherwise(F.col("_at") + 3).cast("bigint").alias("line_no"),
        *schema.fieldNames(),
    )


#: The clean survey's columns and types, flags as whole numbers.
CLEAN_SCHEMA = {
    "sn": "bigint", "latitude": "double", "longitude": "double", "type_of_outlet": "string", "type_of_product_combined": "string",
    **dict.fromkeys(BRAND_COLUMNS, "int"), "product_display_combined": "string", **dict.fromkeys(DISPLAY_COLUMNS, "int"),
    "package_type_combined": "string", **dict.fromkeys(PACKAGE_COLUMNS, "int"), "stock_condition": "string",
    "higher_presence_product": "string",
}


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """A clean survey written as CSV, with its columns found by header name and typed as in ``CLEAN_SCHEMA``.

    Flags are cut to whole numbers, and blank or unparsable ones are 0. Other numbers are null where blank,
    unparsable or NaN; text is null where it is a missing-value token and else unchanged.
    """
    kept = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    text = spark.read.options(header=True, escape='"', multiLine=True, **kept).csv(path)
    typed = {
        "bigint": lambda c: F.col(c).try_cast("bigint"),
        "double": lambda c: F.nanvl(F.col(c).try_cast("double"), F.lit(None).cast("double")),
        "int": F.col,
        "string": missing_to_null,
    }
    return coerce_indicators(text.select(*[typed[t](c).alias(c) for c, t in CLEAN_SCHEMA.items()]), FLAG_COLUMNS)


def write_clean_survey(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write the clean survey to a new path, as Parquet (default) or CSV with a header row."""
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        kept = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        writer.options(header=True, escape='"', **kept).csv(path)
    else:
        writer.parquet(path)
