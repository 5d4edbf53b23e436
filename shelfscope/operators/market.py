"""Market dashboard figures over the outlet survey.

Every figure is computed from one *summary*: the survey grouped by outlet type, stock
condition, stored shelf-leader text and brand-variety code, with the row count and the sums of
every flag (and optionally of brand x package and brand x brand products). The summary is a
single scan with map-side partial aggregation; its size depends on the number of distinct
categories, not on the number of outlets, so every figure after it is a small-table operation.
``dashboard_facts`` builds the summary once and derives all figures from it in one job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.constants import (
    BRAND_COLUMNS,
    DISPLAY_COLUMNS,
    LEADER_ALIASES,
    PACKAGE_COLUMNS,
    SURVEY_TAXONOMY,
)
from shelfscope.functions.numeric import pct, round_half_even
from shelfscope.operators.features import (
    VARIETY_LABELS,
    alias_lookup,
    filter_outlets,
    leader_label,
    with_assortment,
)
from shelfscope.session import cut_lineage

KEYS = ["type_of_outlet", "stock_condition", "leader", "variety_code"]


def _b(c: str) -> str:
    return f"b__{c}"


def _p(c: str) -> str:
    return f"p__{c}"


def _d(c: str) -> str:
    return f"d__{c}"


def _bp(b: str, p: str) -> str:
    return f"bp__{b}__{p}"


def _bb(a: str, b: str) -> str:
    x, y = sorted((a, b))
    return f"bb__{x}__{y}"


def dashboard_summary(
    survey: DataFrame,
    *,
    brands: Sequence[str] = BRAND_COLUMNS,
    packages: Sequence[str] = PACKAGE_COLUMNS,
    displays: Sequence[str] = DISPLAY_COLUMNS,
) -> DataFrame:
    """Group the survey by the dashboard's category keys and sum every flag.

    Columns: the four KEYS, ``n``, ``brands_sum``, ``packages_sum`` and one sum per flag
    (``b__``, ``p__``, ``d__``). The aggregate stays narrow enough for whole-stage code
    generation; products of flags live in ``dashboard_pairs``.
    """
    df = with_assortment(survey, brands, packages, displays).select(
        "type_of_outlet",
        "stock_condition",
        F.col("higher_presence_product").alias("leader"),
        F.col("brand_variety_code").alias("variety_code"),
        "num_brands_present",
        "num_package_types",
        *brands,
        *packages,
        *displays,
    )
    # Wide aggregates are written as SQL strings: one parse instead of several JVM calls per column.
    exprs = ["count(1) AS n", "sum(num_brands_present) AS brands_sum", "sum(num_package_types) AS packages_sum"]
    exprs += [f"sum(`{c}`) AS `{_b(c)}`" for c in brands]
    exprs += [f"sum(`{c}`) AS `{_p(c)}`" for c in packages]
    exprs += [f"sum(`{c}`) AS `{_d(c)}`" for c in displays]
    return df.groupBy(*KEYS).agg(*[F.expr(e) for e in exprs])


def dashboard_pairs(
    survey: DataFrame, brands: Sequence[str] = BRAND_COLUMNS, packages: Sequence[str] = PACKAGE_COLUMNS
) -> DataFrame:
    """Co-stocking counts in long form: (KEYS..., kind, a, b, n).

    ``kind`` 'bb' counts outlets stocking brands a and b (a before b in catalogue order);
    'bp' counts outlets stocking brand a and offering package b. Each row emits only the pairs it
    has (a few on average, at most the catalogue size squared), and partial aggregation folds
    them per partition before the shuffle, so the work follows what outlets actually stock.
    """
    present_b = "filter(array(" + ", ".join(f"IF(`{b}` = 1, {i}, NULL)" for i, b in enumerate(brands)) + "), x -> x IS NOT NULL)"
    present_p = "filter(array(" + ", ".join(f"IF(`{p}` = 1, {i}, NULL)" for i, p in enumerate(packages)) + "), x -> x IS NOT NULL)"
    bnames = "array(" + ", ".join(f"'{b}'" for b in brands) + ")"
    n_brands = "(" + " + ".join(f"`{b}`" for b in brands) + ")"
    pnames = "array(" + ", ".join(f"'{p}'" for p in packages) + ")"
    items = (
        f"concat("
        f"flatten(transform(pb, (x, i) -> transform(slice(pb, i + 2, {len(brands)}), "
        f"y -> named_struct('kind', 'bb', 'a', element_at({bnames}, x + 1), 'b', element_at({bnames}, y + 1))))), "
        f"flatten(transform(pb, x -> transform(pp, "
        f"y -> named_struct('kind', 'bp', 'a', element_at({bnames}, x + 1), 'b', element_at({pnames}, y + 1))))))"
    )
    rows = survey.select(
        "type_of_outlet", "stock_condition", F.col("higher_presence_product").alias("leader"),
        F.expr(f"CASE WHEN {n_brands} <= 1 THEN 0 WHEN {n_brands} = 2 THEN 1 ELSE 2 END").alias("variety_code"),
        F.expr(present_b).alias("pb"), F.expr(present_p).alias("pp"),
    )
    exploded = rows.select(*KEYS, F.expr(f"inline({items})"))
    return exploded.groupBy(*KEYS, "kind", "a", "b").agg(F.count(F.lit(1)).alias("n"))


def _totals(summary: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: the total row count and the total of each summary column (0 when empty)."""
    exprs = ["coalesce(sum(n), 0) AS total"] + [f"CAST(coalesce(sum(`{c}`), 0) AS BIGINT) AS `{c}`" for c in cols]
    return summary.agg(*[F.expr(e) for e in exprs])


def _melt(df: DataFrame, ids: Sequence[str], columns: Mapping[str, str], key: str, value: str) -> DataFrame:
    """Unpivot ``columns`` (summary column -> key label) into (ids..., key, value) rows."""
    renamed = df.selectExpr(*[f"`{c}`" for c in ids], *[f"`{src}` AS `{label}`" for src, label in columns.items()])
    return renamed.unpivot(list(ids), list(columns.values()), key, value)


def _rank(order: Sequence[Column], partition: Sequence[str] = ()) -> Column:
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return F.row_number().over(w)


# ---------------------------------------------------------------- headline figures


def overview_kpis(summary: DataFrame) -> DataFrame:
    """Outlets, mean brands and mean package types (1 decimal) and multi-brand outlets."""
    return summary.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_outlets"),
        round_half_even(F.try_divide(F.sum("brands_sum").cast("double"), F.sum("n").cast("double"))).alias("mean_brands"),
        round_half_even(F.try_divide(F.sum("packages_sum").cast("double"), F.sum("n").cast("double"))).alias(
            "mean_package_types"
        ),
        F.coalesce(F.sum(F.when(F.col("variety_code") >= 1, F.col("n"))), F.lit(0)).cast("bigint").alias("n_multi_brand"),
    )


def category_distribution(summary: DataFrame, key: str) -> DataFrame:
    """Rows per non-null value of ``key`` with count, share of all rows (nulls included) and rank."""
    total = F.sum("n").over(Window.partitionBy())
    counted = summary.groupBy(F.col(key).alias("value")).agg(F.sum("n").alias("n"))
    return (
        counted.withColumn("pct", pct(F.col("n"), total))
        .where(F.col("value").isNotNull())
        .withColumn("rank", _rank([F.desc("n"), F.asc("value")]).cast("int"))
        .select("rank", "value", F.col("n").cast("bigint").alias("n"), "pct")
    )


def stock_condition_distribution(summary: DataFrame) -> DataFrame:
    return category_distribution(summary, "stock_condition")


def shelf_leader_distribution(summary: DataFrame) -> DataFrame:
    """As ``category_distribution``, for shelf leaders: free text, of which there may be more than one task can rank.

    Leaders are dealt out by ranges of the ranking, and each range starts where the ones before it end.
    """
    counted = summary.groupBy(F.col("leader").alias("value")).agg(F.sum("n").cast("bigint").alias("n"))
    order = [F.isnull("value"), F.desc("n"), F.asc("value")]
    ranged = cut_lineage(counted.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    # One row per partition, whatever the number of leaders.
    parts = ranged.groupBy("part").agg(F.count("*").alias("leaders"), F.sum("n").alias("outlets"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        "part", F.coalesce(F.sum("leaders").over(before), F.lit(0)).alias("start"), F.sum("outlets").over(Window.partitionBy()).alias("total")
    )
    placed = ranged.withColumn("place", _rank(order, ["part"])).join(F.broadcast(starts), "part")
    return placed.where(F.col("value").isNotNull()).select(
        (F.col("start") + F.col("place")).cast("int").alias("rank"), "value", "n", pct(F.col("n"), F.col("total")).alias("pct")
    )


def brand_presence(summary: DataFrame, brands: Sequence[str] = BRAND_COLUMNS) -> DataFrame:
    """Outlets per brand flag and share of all rows, ranked by count then name; zeros stay."""
    tot = _totals(summary, [_b(b) for b in brands])
    long = _melt(tot, ["total"], {_b(b): b for b in brands}, "brand", "n")
    return long.select(
        "brand",
        _rank([F.desc("n"), F.asc("brand")]).cast("int").alias("rank"),
        F.col("n").cast("bigint").alias("n"),
        pct(F.col("n"), F.col("total")).alias("pct"),
    )


def top_brands(summary: DataFrame, k: int = 3, brands: Sequence[str] = BRAND_COLUMNS) -> DataFrame:
    """The k most present brands with ``_`` shown as a space."""
    return (
        brand_presence(summary, brands)
        .where(F.col("rank") <= k)
        .select("rank", F.replace(F.col("brand"), F.lit("_"), F.lit(" ")).alias("brand"), "n", "pct")
    )


def outlet_type_stock_crosstab(summary: DataFrame) -> DataFrame:
    """Outlet type x stock condition counts, zero-filled over the types and conditions present."""
    # Stock conditions differ only by case ("well stocked"), so a pivot into columns would
    # collide; each type instead keeps a condition -> count map and is expanded over the list of
    # conditions present, all on the small summary.
    known = summary.where(F.col("type_of_outlet").isNotNull() & F.col("stock_condition").isNotNull())
    counts = known.groupBy("type_of_outlet", "stock_condition").agg(F.sum("n").alias("n"))
    counts = counts.withColumn("all_conditions", F.collect_set("stock_condition").over(Window.partitionBy()))
    per_type = counts.groupBy("type_of_outlet").agg(
        F.first("all_conditions").alias("all_conditions"),
        F.sum("n").cast("bigint").alias("type_total"),
        F.map_from_entries(F.collect_list(F.struct("stock_condition", "n"))).alias("cells"),
    )
    ranked = per_type.withColumn("type_rank", _rank([F.desc("type_total"), F.asc("type_of_outlet")]).cast("int"))
    return ranked.select(
        F.col("type_of_outlet").alias("outlet_type"),
        F.explode("all_conditions").alias("stock_condition"),
        "cells",
        "type_total",
        "type_rank",
    ).select(
        "outlet_type",
        "stock_condition",
        F.coalesce(F.try_element_at(F.col("cells"), F.col("stock_condition")), F.lit(0)).cast("bigint").alias("n"),
        "type_total",
        "type_rank",
    )


def multi_brand_by_outlet_type(summary: DataFrame) -> DataFrame:
    return (
        summary.where(F.col("type_of_outlet").isNotNull())
        .groupBy(F.col("type_of_outlet").alias("outlet_type"))
        .agg(
            F.coalesce(F.sum(F.when(F.col("variety_code") >= 1, F.col("n"))), F.lit(0)).cast("bigint").alias("multiple_brands"),
            F.coalesce(F.sum(F.when(F.col("variety_code") == 0, F.col("n"))), F.lit(0)).cast("bigint").alias("single_brand"),
        )
    )


def variety_distribution(summary: DataFrame) -> DataFrame:
    labels = F.element_at(F.array(*[F.lit(v) for v in VARIETY_LABELS]), F.col("variety_code") + 1)
    total = F.sum("n").over(Window.partitionBy())
    return (
        summary.groupBy(labels.alias("variety"))
        .agg(F.sum("n").cast("bigint").alias("n"))
        .select("variety", "n", pct(F.col("n"), total).alias("pct"))
    )


def package_distribution(summary: DataFrame, packages: Sequence[str] = PACKAGE_COLUMNS) -> DataFrame:
    tot = _totals(summary, [_p(p) for p in packages])
    long = _melt(tot, ["total"], {_p(p): p for p in packages}, "package", "n")
    flags = F.sum("n").over(Window.partitionBy())
    return long.select(
        "package",
        F.col("n").cast("bigint").alias("n"),
        pct(F.col("n"), F.col("total")).alias("pct_of_outlets"),
        pct(F.col("n"), F.when(flags > 0, flags)).alias("pct_of_flags"),
    )


def package_by_outlet_type(summary: DataFrame, packages: Sequence[str] = PACKAGE_COLUMNS) -> DataFrame:
    by_type = (
        summary.where(F.col("type_of_outlet").isNotNull())
        .groupBy(F.col("type_of_outlet").alias("outlet_type"))
        .agg(*[F.sum(_p(p)).alias(_p(p)) for p in packages])
    )
    long = _melt(by_type, ["outlet_type"], {_p(p): p for p in packages}, "package", "n")
    return long.select("outlet_type", "package", F.col("n").cast("bigint").alias("n"))


def display_by_outlet_type(summary: DataFrame, displays: Sequence[str] = DISPLAY_COLUMNS) -> DataFrame:
    by_type = (
        summary.where(F.col("type_of_outlet").isNotNull())
        .groupBy(F.col("type_of_outlet").alias("outlet_type"))
        .agg(*[F.sum(_d(d)).alias(_d(d)) for d in displays])
    )
    long = _melt(by_type, ["outlet_type"], {_d(d): d for d in displays}, "display", "n")
    type_ticks = F.sum("n").over(Window.partitionBy("outlet_type"))
    return long.select(
        "outlet_type",
        "display",
        F.col("n").cast("bigint").alias("n"),
        pct(F.col("n"), F.when(type_ticks > 0, type_ticks)).alias("pct"),
    )


def package_by_top_brands(
    summary: DataFrame, pairs: DataFrame, k: int = 5, brands: Sequence[str] = BRAND_COLUMNS,
    packages: Sequence[str] = PACKAGE_COLUMNS,
) -> DataFrame:
    """For each of the k most present brands, outlets stocking it that offer each package."""
    top = brand_presence(summary, brands).where(F.col("rank") <= k).select("brand", "rank")
    grid = top.select("brand", "rank", F.explode(F.array(*[F.lit(p) for p in packages])).alias("package"))
    counts = pairs.where(F.col("kind") == "bp").groupBy(F.col("a").alias("brand"), F.col("b").alias("package")).agg(
        F.sum("n").alias("n")
    )
    return grid.join(counts, ["brand", "package"], "left").select(
        "brand", "rank", "package", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def _label_summary(summary: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    labelled = summary.withColumn("label", leader_label(F.col("leader")))
    return labelled.withColumn("brand_column", alias_lookup(F.col("label"), aliases))


def package_by_dominant_brand(
    summary: DataFrame,
    pairs: DataFrame,
    k: int = 3,
    aliases: Mapping[str, str] = LEADER_ALIASES,
    packages: Sequence[str] = PACKAGE_COLUMNS,
) -> DataFrame:
    """For the k most frequent aliased labels (not merged), packages where the label leads and its brand is stocked."""
    labelled = _label_summary(summary, aliases).where(F.col("brand_column").isNotNull())
    top = (
        labelled.groupBy("label", "brand_column").agg(F.sum("n").alias("n_label"))
        .withColumn("rank", _rank([F.desc("n_label"), F.asc("label")]).cast("int"))
        .where(F.col("rank") <= k)
    )
    led = (
        _label_summary(pairs.where(F.col("kind") == "bp"), aliases)
        .where(F.col("a") == F.col("brand_column"))
        .groupBy("label", F.col("b").alias("package"))
        .agg(F.sum("n").alias("n"))
    )
    grid = top.select("label", "rank", F.explode(F.array(*[F.lit(p) for p in packages])).alias("package"))
    long = grid.join(led, ["label", "package"], "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    label_total = F.sum("n").over(Window.partitionBy("label"))
    return long.select(
        "label", "rank", "package", "n", pct(F.col("n"), F.when(label_total > 0, label_total)).alias("pct")
    )


def packages_by_variety(summary: DataFrame) -> DataFrame:
    """Mean package types per variety; always Single, Double, Multiple, null for an empty group."""
    row = summary.agg(
        *[F.sum(F.when(F.col("variety_code") == i, F.col("packages_sum"))).alias(f"s{i}") for i in range(3)],
        *[F.sum(F.when(F.col("variety_code") == i, F.col("n"))).alias(f"n{i}") for i in range(3)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(label).alias("variety"),
                F.try_divide(F.col(f"s{i}").cast("double"), F.col(f"n{i}").cast("double")).alias("mean_package_types"),
            )
            for i, label in enumerate(VARIETY_LABELS)
        ]
    )
    return row.select(F.inline(rows))


def brand_cooccurrence(pairs: DataFrame, brands: Sequence[str] = BRAND_COLUMNS) -> DataFrame:
    """Full symmetric brand x brand matrix of outlets stocking both; diagonal 0, absent pairs 0."""
    counts = pairs.where(F.col("kind") == "bb").groupBy("a", "b").agg(F.sum("n").alias("n"))
    mirrored = counts.select(F.col("a").alias("brand_a"), F.col("b").alias("brand_b"), "n").unionByName(
        counts.select(F.col("b").alias("brand_a"), F.col("a").alias("brand_b"), "n")
    )
    cells = ", ".join(f"named_struct('brand_a', '{a}', 'brand_b', '{b}')" for a in brands for b in brands)
    grid = pairs.sparkSession.range(1).select(F.expr(f"inline(array({cells}))"))
    return grid.join(F.broadcast(mirrored), ["brand_a", "brand_b"], "left").select(
        "brand_a", "brand_b", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def dominance_by_brand(summary: DataFrame, aliases: Mapping[str, str] = LEADER_ALIASES) -> DataFrame:
    """Rows led by each brand column, all aliases merged."""
    return (
        _label_summary(summary, aliases)
        .where(F.col("brand_column").isNotNull())
        .groupBy(F.col("brand_column").alias("brand"))
        .agg(F.sum("n").cast("bigint").alias("dominance"))
    )


def presence_vs_dominance(
    summary: DataFrame, k: int = 5, aliases: Mapping[str, str] = LEADER_ALIASES, brands: Sequence[str] = BRAND_COLUMNS
) -> DataFrame:
    top = brand_presence(summary, brands).where(F.col("rank") <= k)
    dom = dominance_by_brand(summary, aliases)
    return top.join(dom, "brand", "left").select(
        "brand",
        "rank",
        F.col("n").alias("presence"),
        F.coalesce(F.col("dominance"), F.lit(0)).cast("bigint").alias("dominance"),
        pct(F.coalesce(F.col("dominance"), F.lit(0)), F.when(F.col("n") > 0, F.col("n"))).alias("ratio"),
    )


def brand_scorecard(
    summary: DataFrame, pairs: DataFrame, aliases: Mapping[str, str] = LEADER_ALIASES, brands: Sequence[str] = BRAND_COLUMNS
) -> DataFrame:
    """One row per brand: presence and share, dominance and ratio, and its most frequent partner."""
    pres = brand_presence(summary, brands)
    dom = dominance_by_brand(summary, aliases)
    co = brand_cooccurrence(pairs, brands).where(F.col("brand_a") != F.col("brand_b"))
    best = co.groupBy(F.col("brand_a").alias("brand")).agg(
        F.min_by(F.struct(F.col("brand_b"), F.col("n")), F.struct(-F.col("n"), F.col("brand_b"))).alias("best")
    )
    return (
        pres.join(dom, "brand", "left")
        .join(best, "brand", "left")
        .select(
            "brand",
            F.col("n").alias("presence"),
            "pct",
            F.coalesce(F.col("dominance"), F.lit(0)).cast("bigint").alias("dominance"),
            pct(F.coalesce(F.col("dominance"), F.lit(0)), F.when(F.col("n") > 0, F.col("n"))).alias("ratio"),
            F.col("best.brand_b").alias("partner"),
            F.col("best.n").alias("partner_n"),
        )
    )


def outlet_type_profile(
    summary: DataFrame, packages: Sequence[str] = PACKAGE_COLUMNS, displays: Sequence[str] = DISPLAY_COLUMNS
) -> DataFrame:
    names = dict(zip(packages, ["pet", "glass", "can"])) | dict(zip(displays, ["shelf", "cooler", "stand"]))
    return (
        summary.where(F.col("type_of_outlet").isNotNull())
        .groupBy(F.col("type_of_outlet").alias("outlet_type"))
        .agg(
            F.sum("n").cast("bigint").alias("n_outlets"),
            F.coalesce(F.sum(F.when(F.col("variety_code") >= 1, F.col("n"))), F.lit(0)).cast("bigint").alias("multiple_brands"),
            *[F.sum(_p(p)).cast("bigint").alias(names[p]) for p in packages],
            *[F.sum(_d(d)).cast("bigint").alias(names[d]) for d in displays],
            round_half_even(F.sum("brands_sum").cast("double") / F.sum("n").cast("double")).alias("mean_brands"),
        )
    )


def filter_options(summary: DataFrame) -> DataFrame:
    """Sorted distinct outlet types and stock conditions, numbered per column."""
    long = summary.select(
        F.explode(
            F.array(
                F.struct(F.lit("type_of_outlet").alias("column"), F.col("type_of_outlet").alias("value")),
                F.struct(F.lit("stock_condition").alias("column"), F.col("stock_condition").alias("value")),
            )
        ).alias("o")
    ).select("o.*")
    distinct = long.where(F.col("value").isNotNull()).distinct()
    return distinct.select("column", _rank([F.asc("value")], ["column"]).cast("int").alias("position"), "value")


def category_suggestions(summary: DataFrame, taxonomy=SURVEY_TAXONOMY) -> DataFrame:
    """Brands ranked within each drink category by outlets stocking them; ties keep taxonomy order."""
    brands = [b for _, members in taxonomy for b in members]
    tot = _totals(summary, [_b(b) for b in brands])
    rows = F.expr(
        "array("
        + ", ".join(
            f"named_struct('category', '{cat}', 'position', {pos}, 'brand', '{b}', 'n', `{_b(b)}`)"
            for cat, members in taxonomy
            for pos, b in enumerate(members)
        )
        + ")"
    )
    long = tot.select(F.inline(rows))
    return long.select(
        "category",
        _rank([F.desc("n"), F.asc("position")], ["category"]).cast("int").alias("rank"),
        "brand",
        F.col("n").cast("bigint").alias("n"),
    )


def top_combinations(survey: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent product-combination strings (exact text), ties by text ascending."""
    counted = (
        survey.where(F.col("type_of_product_combined").isNotNull())
        .groupBy(F.col("type_of_product_combined").alias("combination"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = counted.orderBy(F.desc("n"), F.asc("combination")).limit(k)
    return top.select(_rank([F.desc("n"), F.asc("combination")]).cast("int").alias("rank"), "combination", "n")


# ---------------------------------------------------------------- one job for the whole dashboard


def _facts(name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Melt one figure into (figure, key_a, key_b, measure, value) rows."""
    measures = [c for c in df.columns if c not in keys]
    key_a = F.col(keys[0]).cast("string") if keys else F.lit(None).cast("string")
    key_b = F.col(keys[1]).cast("string") if len(keys) > 1 else F.lit(None).cast("string")
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    return df.select(F.lit(name).alias("figure"), key_a.alias("key_a"), key_b.alias("key_b"), F.inline(cells))


def dashboard_facts(
    survey: DataFrame,
    outlet_types: Sequence[str] = (),
    stock_conditions: Sequence[str] = (),
    materialize=None,
) -> DataFrame:
    """Every dashboard figure for the chosen filters, from one summary scan, as a long fact table.

    ``materialize`` receives the summary and returns a reusable copy (a checkpoint on a cluster),
    so the survey is scanned once however many figures are derived.
    """
    filtered = filter_outlets(survey, outlet_types, stock_conditions)
    summary = dashboard_summary(filtered)
    pairs = dashboard_pairs(filtered)
    if materialize is not None:
        summary = materialize(summary)
        pairs = materialize(pairs)
    options = filter_options(summary if not outlet_types and not stock_conditions else dashboard_summary(survey))
    parts = [
        _facts("overview_kpis", overview_kpis(summary), []),
        _facts("stock_condition_distribution", stock_condition_distribution(summary), ["value"]),
        _facts("shelf_leader_distribution", shelf_leader_distribution(summary), ["value"]),
        _facts("brand_presence", brand_presence(summary), ["brand"]),
        _facts("top_brands", top_brands(summary), ["brand"]),
        _facts("outlet_type_stock_crosstab", outlet_type_stock_crosstab(summary), ["outlet_type", "stock_condition"]),
        _facts("multi_brand_by_outlet_type", multi_brand_by_outlet_type(summary), ["outlet_type"]),
        _facts("variety_distribution", variety_distribution(summary), ["variety"]),
        _facts("package_distribution", package_distribution(summary), ["package"]),
        _facts("package_by_outlet_type", package_by_outlet_type(summary), ["outlet_type", "package"]),
        _facts("package_by_top_brands", package_by_top_brands(summary, pairs), ["brand", "package"]),
        _facts("package_by_dominant_brand", package_by_dominant_brand(summary, pairs), ["label", "package"]),
        _facts("packages_by_variety", packages_by_variety(summary), ["variety"]),
        _facts("brand_cooccurrence", brand_cooccurrence(pairs), ["brand_a", "brand_b"]),
        _facts("presence_vs_dominance", presence_vs_dominance(summary), ["brand"]),
        _facts("display_by_outlet_type", display_by_outlet_type(summary), ["outlet_type", "display"]),
        _facts("outlet_type_profile", outlet_type_profile(summary), ["outlet_type"]),
        _facts("filter_options", options, ["column", "value"]),
        _facts("top_combinations", top_combinations(filtered), ["combination"]),
    ]
    return reduce(DataFrame.unionByName, parts)
