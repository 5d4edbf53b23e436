"""Per-outlet derived features of the clean survey: assortment counts, variety, shelf leader, footfall.

All are narrow projections, so they fuse into the scan's whole-stage code and never shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.constants import (
    BRAND_COLUMNS,
    DISPLAY_COLUMNS,
    LEADER_ALIASES,
    PACKAGE_COLUMNS,
    STOCK_WEIGHT_DEFAULT,
    STOCK_WEIGHTS,
)
from shelfscope.functions.text import strip_ws, title_case

VARIETY_LABELS = ["Single", "Double", "Multiple"]


def row_sum(cols: Sequence[str]) -> Column:
    """Sum of integer flag columns within one row."""
    return reduce(add, [F.col(c) for c in cols])


def filter_outlets(df: DataFrame, outlet_types: Sequence[str] = (), stock_conditions: Sequence[str] = ()) -> DataFrame:
    """Keep rows whose outlet type and stock condition are in the chosen lists (exact match).

    An empty list means no filter on that column. The predicates push down into the Parquet scan.
    """
    if outlet_types:
        df = df.where(F.col("type_of_outlet").isin(list(outlet_types)))
    if stock_conditions:
        df = df.where(F.col("stock_condition").isin(list(stock_conditions)))
    return df


def coerce_indicators(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Parse flag columns read back as text: numbers truncate to int (1.9 gives 1, no clamping);
    anything unparsable or missing gives 0."""
    return df.withColumns(
        {c: F.coalesce(F.col(c).cast("string").try_cast("double").try_cast("int"), F.lit(0)) for c in cols}
    )


def variety_code(n_brands: Column) -> Column:
    """0 for zero or one brand, 1 for two, 2 for more."""
    return F.when(n_brands <= 1, 0).when(n_brands == 2, 1).otherwise(2).cast("int")


def variety_label(n_brands: Column) -> Column:
    return F.when(n_brands <= 1, "Single").when(n_brands == 2, "Double").otherwise("Multiple")


def leader_label(c: Column | str = "higher_presence_product") -> Column:
    """Shelf-leader text stripped and title-cased; ``Unknown`` when null."""
    return F.coalesce(title_case(strip_ws(c)), F.lit("Unknown"))


def alias_lookup(label: Column, aliases: Mapping[str, str] = LEADER_ALIASES) -> Column:
    """Map a title-cased brand label to its survey brand column; unmapped labels give null."""
    m = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    return F.try_element_at(m, label)


def stock_score(c: Column | str = "stock_condition", weights: Mapping[str, float] = STOCK_WEIGHTS) -> Column:
    m = F.create_map(*[F.lit(x) for k, v in weights.items() for x in (k, float(v))])
    return F.coalesce(F.try_element_at(m, F.col(c) if isinstance(c, str) else c), F.lit(float(STOCK_WEIGHT_DEFAULT)))


def with_assortment(
    df: DataFrame,
    brands: Sequence[str] = BRAND_COLUMNS,
    packages: Sequence[str] = PACKAGE_COLUMNS,
    displays: Sequence[str] = DISPLAY_COLUMNS,
) -> DataFrame:
    """Add the row counts of brands, package types and display methods, and the variety fields."""
    nb = row_sum(brands).cast("int")
    return df.withColumns(
        {
            "num_brands_present": nb,
            "num_package_types": row_sum(packages).cast("int"),
            "num_display_methods": row_sum(displays).cast("int"),
        }
    ).withColumns(
        {
            "is_multiple_brands": (F.col("num_brands_present") > 1).cast("int"),
            "brand_variety": variety_label(F.col("num_brands_present")),
            "brand_variety_code": variety_code(F.col("num_brands_present")),
        }
    )


def with_features(df: DataFrame, weights: Mapping[str, float] = STOCK_WEIGHTS) -> DataFrame:
    """All derived features: assortment counts, variety, dominant brand, stock and footfall scores."""
    out = with_assortment(df)
    return out.withColumns(
        {
            "dominant_brand": leader_label("higher_presence_product"),
            "stock_score": stock_score("stock_condition", weights),
        }
    ).withColumn(
        "footfall_score",
        (F.col("num_brands_present") + F.col("num_package_types") + F.col("num_display_methods")).cast("double")
        + F.col("stock_score"),
    )


FEATURE_COLUMNS = [
    "sn", "num_brands_present", "num_package_types", "num_display_methods", "is_multiple_brands",
    "brand_variety", "brand_variety_code", "dominant_brand", "stock_score", "footfall_score",
]


def survey_feature_table(survey: DataFrame) -> DataFrame:
    """One row per survey row with the derived features the dashboard and the models use."""
    return with_features(survey).select(*FEATURE_COLUMNS)


def canonical_leaders(survey: DataFrame, aliases: Mapping[str, str] = LEADER_ALIASES) -> DataFrame:
    """Distinct shelf-leader labels with their brand column (null if unaliased) and outlet counts."""
    return (
        survey.select(leader_label("higher_presence_product").alias("label"))
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("n_outlets"))
        .select("label", alias_lookup(F.col("label"), aliases).alias("brand_column"), "n_outlets")
    )
