"""Consumer activity on the app: repeated taps in the interaction log and per-outlet rating summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.numeric import round_half_even
from shelfscope.functions.text import strip_ws


def interaction_double_taps(interactions: DataFrame, gap_seconds: int = 5) -> DataFrame:
    """Interactions that repeat the previous one of the same user, outlet, action and brand within
    ``gap_seconds``: interaction_id, repeat_of (the first tap of the run), seconds_after.

    Taps form a run while each follows the previous one within the gap; every tap after the first
    of a run is a repeat. Rows with a null user, outlet or time are never counted as repeats.
    Runs are found with lag and a running sum per (user, outlet, action, brand), so no pairs of
    taps are formed.
    """
    keys = ["user_id", "outlet_id", "action", "brand_id"]
    known = interactions.where(F.col("user_id").isNotNull() & F.col("outlet_id").isNotNull() & F.col("timestamp").isNotNull())
    w = Window.partitionBy(*keys).orderBy("timestamp", "interaction_id")
    gap = F.col("timestamp").cast("double") - F.lag(F.col("timestamp").cast("double")).over(w)
    marked = known.select("interaction_id", *keys, "timestamp", gap.alias("gap"))
    marked = marked.withColumn("starts", F.when(F.col("gap").isNull() | (F.col("gap") > gap_seconds), 1).otherwise(0))
    marked = marked.withColumn("run", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    run = Window.partitionBy(*keys, "run").orderBy("timestamp", "interaction_id")
    marked = marked.withColumns(
        {"repeat_of": F.first("interaction_id").over(run), "first_time": F.first("timestamp").over(run)}
    )
    return marked.where(F.col("starts") == 0).select(
        "interaction_id", "repeat_of",
        (F.col("timestamp").cast("double") - F.col("first_time").cast("double")).alias("seconds_after"),
    )


def drop_double_taps(interactions: DataFrame, gap_seconds: int = 5) -> DataFrame:
    """The log without rows that follow one of the same user, outlet, action and brand within ``gap_seconds``.

    Of a run of quick taps only the first stays. Rows with a null user or time always stay; null
    outlets equal each other, as do null brands.
    """
    alike = Window.partitionBy("user_id", "outlet_id", "action", "brand_id").orderBy("timestamp", "interaction_id")
    known = F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()
    time = F.unix_micros("timestamp")
    taps = interactions.where(known).withColumn("_gap", time - F.lag(time).over(alike))
    first = taps.where(F.col("_gap").isNull() | (F.col("_gap") > gap_seconds * 1_000_000)).drop("_gap")
    return first.unionByName(interactions.where(~known))


def outlet_activity_trend(interactions: DataFrame) -> DataFrame:
    """Visits and accepted alternatives of each outlet by week, which starts on Monday in UTC."""
    counted = drop_double_taps(interactions).where(
        F.col("outlet_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("action").isin("patronize", "accepted_alternative")
    )
    return counted.groupBy("outlet_id", F.date_trunc("week", "timestamp").cast("date").alias("week_start")).agg(
        F.count_if(F.col("action") == "patronize").alias("n_patronize"),
        F.count_if(F.col("action") == "accepted_alternative").alias("n_accepted"),
    )


def brand_switching(interactions: DataFrame, users: DataFrame, brands: DataFrame) -> DataFrame:
    """How often each consumer accepted each brand instead of their favourite, and the brand's rank for that favourite.

    Favourites and brand names are compared in lower case without outer white space. The rank orders
    the brands that replaced a favourite by their switches over all consumers who share it.
    """
    plain = lambda c: F.lower(strip_ws(c))
    fans = users.where(F.col("role") == "consumer").select("user_id", plain("favourite_drink").alias("favourite"))
    accepted = drop_double_taps(interactions.where(F.col("action") == "accepted_alternative"))
    switches = (
        accepted.groupBy("user_id", "brand_id").agg(F.count("*").alias("n_switches"))
        .join(fans.where(F.col("favourite") != ""), "user_id")
        .join(brands.select("brand_id", F.col("name").alias("brand")), "brand_id")
        .where(plain("brand") != F.col("favourite"))
    )
    best_first = Window.partitionBy("favourite").orderBy(F.desc("_all"), "brand_id")
    ranks = switches.groupBy("favourite", "brand_id").agg(F.sum("n_switches").alias("_all")).select(
        "favourite", "brand_id", F.row_number().over(best_first).alias("win_rank")
    )
    return switches.join(ranks, ["favourite", "brand_id"]).select(
        "user_id", "favourite", "brand_id", "brand", "n_switches", "win_rank"
    )


def outlet_rating_summary(ratings: DataFrame, outlets: DataFrame) -> DataFrame:
    """Per rated outlet: name, number of ratings, distinct raters, mean rating (2 decimals,
    half-to-even), share of 5-star ratings (1 decimal) and the latest rating time."""
    per = ratings.where(F.col("outlet_id").isNotNull()).groupBy("outlet_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_raters"),
        F.avg("rating").alias("mean"),
        F.count_if(F.col("rating") == 5).alias("fives"),
        F.max("timestamp").alias("last_rated"),
    )
    return per.join(outlets.select("outlet_id", "name"), "outlet_id", "left").select(
        "outlet_id", "name", "n_ratings", "n_raters",
        round_half_even(F.col("mean"), 2).alias("mean_rating"),
        round_half_even(F.lit(100.0) * F.col("fives") / F.col("n_ratings"), 1).alias("pct_five_star"),
        "last_rated",
    )
