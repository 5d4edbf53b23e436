"""Consumer-app jobs over the app tables, taking ``(spark, root)``.

The ``*_SQL`` constants state the results in DuckDB SQL over views named after the tables
(nearest-outlet matching by comparing every pair, which is only for checking small tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import activity, catalog, recommend
from shelfscope.plans.geo import _hav
from shelfscope.sources.tables import read_table


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def outlet_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every app outlet with its location and brand list, as the consumer map shows them."""
    return catalog.outlet_catalog(*_t(spark, root, "outlets", "outlet_brands", "brands"))


def owner_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Every owner's outlets with brand lists and counts."""
    return catalog.owner_portfolio(*_t(spark, root, "outlets", "outlet_brands", "brands"))


def trending_brands(spark: SparkSession, root: str) -> DataFrame:
    """The five catalogue brands linked to the most outlets."""
    return catalog.trending_brands(*_t(spark, root, "brands", "outlet_brands"), k=5)


def explore_brand_outlets(spark: SparkSession, root: str, brand: str = "Coca-Cola", user_id: int = 1) -> DataFrame:
    """Outlets stocking a brand with their distance from a user's home."""
    return catalog.explore_brand_outlets(*_t(spark, root, "outlets", "outlet_brands", "brands", "users"), brand, user_id)


def normalize_outlet_type(spark: SparkSession, root: str) -> DataFrame:
    """Model category of every app outlet's typed outlet type."""
    return catalog.normalize_outlet_type(read_table(spark, root, "outlets"))


def consumer_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Nearest outlet within 2 km of every consumer, with favourite availability or alternatives."""
    return recommend.consumer_recommendations(*_t(spark, root, "users", "outlets", "outlet_brands", "brands"))


# ------------------------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect).

_LISTS = """
l AS (SELECT DISTINCT outlet_id, brand_id FROM outlet_brands),
k AS (SELECT l.outlet_id, b.name FROM l JOIN brands b ON b.brand_id = l.brand_id),
g AS (SELECT outlet_id, array_to_string(list_sort(list(name)), ', ') AS brands, count(*) AS n FROM k GROUP BY 1)
"""

OUTLET_CATALOG_SQL = f"""
WITH {_LISTS}
SELECT o.outlet_id, o.name, o.outlet_type, o.latitude, o.longitude, coalesce(g.brands, '') AS brands,
       coalesce(g.n, 0)::INT AS n_brands
FROM outlets o LEFT JOIN g ON g.outlet_id = o.outlet_id
"""

OWNER_PORTFOLIO_SQL = f"""
WITH {_LISTS}
SELECT o.owner_id, o.outlet_id, o.name, o.outlet_type, coalesce(g.brands, 'None') AS brands,
       coalesce(g.n, 0)::INT AS n_brands
FROM outlets o LEFT JOIN g ON g.outlet_id = o.outlet_id WHERE o.owner_id IS NOT NULL
"""

TRENDING_BRANDS_SQL = """
WITH c AS (SELECT b.brand_id, b.name, count(DISTINCT ob.outlet_id) AS n_outlets
           FROM outlet_brands ob JOIN brands b ON b.brand_id = ob.brand_id GROUP BY 1, 2)
SELECT * FROM (SELECT (row_number() OVER (ORDER BY n_outlets DESC, name, brand_id))::INT AS rank, brand_id, name,
                      n_outlets::BIGINT AS n_outlets FROM c) WHERE rank <= 5
"""

EXPLORE_BRAND_OUTLETS_SQL = f"""
WITH h AS (SELECT home_latitude AS ulat, home_longitude AS ulon FROM users WHERE user_id = 1 LIMIT 1),
sel AS (SELECT DISTINCT ob.outlet_id FROM outlet_brands ob JOIN brands b ON b.brand_id = ob.brand_id
        WHERE b.name = 'Coca-Cola')
SELECT o.outlet_id, o.name, o.outlet_type, o.latitude, o.longitude,
       CASE WHEN h.ulat + h.ulon + o.latitude + o.longitude IS NOT NULL
            THEN round({_hav("h.ulat", "h.ulon", "o.latitude", "o.longitude")}, 2) END AS distance_km
FROM outlets o JOIN sel ON sel.outlet_id = o.outlet_id LEFT JOIN h ON true
"""

NORMALIZE_OUTLET_TYPE_SQL = """
WITH t AS (SELECT outlet_id, outlet_type, lower(regexp_replace(outlet_type, '^\\s+|\\s+$', '', 'g')) AS low FROM outlets)
SELECT outlet_id, outlet_type,
       CASE WHEN outlet_type IS NULL OR low = '' THEN 'shop'
            WHEN contains(low, 'mobile') OR contains(low, 'hawking') THEN 'hawker'
            WHEN contains(low, 'kiosk') THEN 'kiosk'
            ELSE regexp_split_to_array(low, '\\s+')[1] END AS type_code
FROM t
"""

CONSUMER_RECOMMENDATIONS_SQL = f"""
WITH c AS (SELECT user_id, home_latitude AS ulat, home_longitude AS ulon, favourite_drink FROM users
           WHERE role = 'consumer' AND home_latitude IS NOT NULL AND home_longitude IS NOT NULL),
o AS (SELECT outlet_id, latitude, longitude FROM outlets WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
p AS (SELECT c.user_id, o.outlet_id, {_hav("c.ulat", "c.ulon", "o.latitude", "o.longitude")} AS d FROM c, o),
pr AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY d, outlet_id) AS rk FROM p),
m AS (SELECT c.user_id, c.favourite_drink, CASE WHEN pr.d <= 2.0 THEN pr.outlet_id END AS outlet_id,
             CASE WHEN pr.d <= 2.0 THEN pr.d END AS distance_km
      FROM c LEFT JOIN pr ON pr.user_id = c.user_id AND pr.rk = 1),
fav AS (SELECT name, min(brand_id) AS fav_id, arg_min(category, brand_id) AS fav_cat FROM brands GROUP BY name),
s AS (SELECT DISTINCT ob.outlet_id, b.brand_id, b.name, b.category FROM outlet_brands ob JOIN brands b ON b.brand_id = ob.brand_id),
mf AS (SELECT m.*, fav.fav_id, fav.fav_cat, fav.name AS fav_name,
              (SELECT count(*) FROM s WHERE s.outlet_id = m.outlet_id) AS n_stocked,
              (SELECT count(*) FROM s WHERE s.outlet_id = m.outlet_id AND s.brand_id = fav.fav_id) > 0 AS has_fav,
              (SELECT count(*) FROM s WHERE s.outlet_id = m.outlet_id AND s.category = fav.fav_cat) AS n_same
       FROM m LEFT JOIN fav ON fav.name = m.favourite_drink),
st AS (SELECT *, CASE WHEN outlet_id IS NULL THEN 'too_far'
                      WHEN fav_id IS NULL OR n_stocked = 0 THEN 'none'
                      WHEN has_fav THEN 'available' ELSE 'alternative' END AS status FROM mf)
SELECT user_id, outlet_id, distance_km, status, fav_name AS brand FROM st WHERE status = 'available'
UNION ALL
SELECT user_id, outlet_id, distance_km, status, NULL FROM st WHERE status IN ('too_far', 'none')
UNION ALL
SELECT DISTINCT st.user_id, st.outlet_id, st.distance_km, st.status, s.name
FROM st JOIN s ON s.outlet_id = st.outlet_id
WHERE st.status = 'alternative' AND (st.n_same = 0 OR s.category = st.fav_cat)
"""


def interaction_double_taps(spark: SparkSession, root: str) -> DataFrame:
    """Interaction-log rows that repeat the same tap within five seconds."""
    from shelfscope.operators.activity import interaction_double_taps as taps

    return taps(read_table(spark, root, "user_interactions"), 5)


def outlet_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Ratings per outlet: counts, raters, mean, five-star share and latest rating."""
    from shelfscope.operators.activity import outlet_rating_summary as summary

    return summary(read_table(spark, root, "outlet_ratings"), read_table(spark, root, "outlets"))


def outlet_activity_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly visits and accepted alternatives per outlet, without double taps."""
    return activity.outlet_activity_trend(read_table(spark, root, "user_interactions"))


def brand_switching(spark: SparkSession, root: str) -> DataFrame:
    """Which brands each consumer took instead of their favourite, ranked per favourite."""
    return activity.brand_switching(*_t(spark, root, "user_interactions", "users", "brands"))


_SINGLE_TAPS = """
WITH t AS (SELECT *, lag(timestamp) OVER (PARTITION BY user_id, outlet_id, action, brand_id
                                          ORDER BY timestamp, interaction_id) AS before FROM user_interactions),
s AS (SELECT * FROM t WHERE user_id IS NULL OR timestamp IS NULL OR before IS NULL
      OR epoch_us(timestamp) - epoch_us(before) > 5000000)
"""

OUTLET_ACTIVITY_TREND_SQL = _SINGLE_TAPS + """
SELECT outlet_id, date_trunc('week', timestamp)::DATE AS week_start,
       count(*) FILTER (WHERE action = 'patronize') AS n_patronize,
       count(*) FILTER (WHERE action = 'accepted_alternative') AS n_accepted
FROM s WHERE outlet_id IS NOT NULL AND timestamp IS NOT NULL AND action IN ('patronize', 'accepted_alternative')
GROUP BY ALL
"""

BRAND_SWITCHING_SQL = _SINGLE_TAPS + """
, f AS (SELECT user_id, lower(trim(favourite_drink)) AS favourite FROM users WHERE role = 'consumer'),
n AS (SELECT s.user_id, f.favourite, s.brand_id, b.name AS brand, count(*) AS n_switches
      FROM s JOIN f USING (user_id) JOIN brands b ON b.brand_id = s.brand_id
      WHERE action = 'accepted_alternative' AND favourite <> '' AND lower(trim(b.name)) <> favourite GROUP BY ALL),
a AS (SELECT favourite, brand_id, sum(n_switches) AS total FROM n GROUP BY favourite, brand_id),
r AS (SELECT favourite, brand_id, row_number() OVER (PARTITION BY favourite ORDER BY total DESC, brand_id) AS win_rank FROM a)
SELECT user_id, favourite, brand_id, brand, n_switches, win_rank::INT AS win_rank FROM n JOIN r USING (favourite, brand_id)
"""

INTERACTION_DOUBLE_TAPS_SQL = """
WITH k AS (SELECT interaction_id, user_id, outlet_id, action, brand_id, timestamp, epoch_us(timestamp) / 1e6 AS t
           FROM user_interactions WHERE user_id IS NOT NULL AND outlet_id IS NOT NULL AND timestamp IS NOT NULL),
g AS (SELECT *, t - lag(t) OVER w AS gap FROM k
      WINDOW w AS (PARTITION BY user_id, outlet_id, action, brand_id ORDER BY timestamp, interaction_id)),
s AS (SELECT *, CASE WHEN gap IS NULL OR gap > 5 THEN 1 ELSE 0 END AS starts FROM g),
r AS (SELECT *, sum(starts) OVER (PARTITION BY user_id, outlet_id, action, brand_id ORDER BY timestamp, interaction_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM s),
f AS (SELECT *, first(interaction_id) OVER w2 AS repeat_of, first(t) OVER w2 AS t0 FROM r
      WINDOW w2 AS (PARTITION BY user_id, outlet_id, action, brand_id, run ORDER BY timestamp, interaction_id))
SELECT interaction_id, repeat_of, t - t0 AS seconds_after FROM f WHERE starts = 0
"""

OUTLET_RATING_SUMMARY_SQL = """
WITH p AS (SELECT outlet_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters, avg(rating) AS m,
                  count(*) FILTER (WHERE rating = 5) AS fives, max(timestamp) AS last_rated
           FROM outlet_ratings WHERE outlet_id IS NOT NULL GROUP BY 1)
SELECT p.outlet_id, o.name, p.n_ratings::BIGINT AS n_ratings, p.n_raters::BIGINT AS n_raters,
       round_even(m * 100, 0) / 100 AS mean_rating, round_even(100e0 * fives / n_ratings * 10, 0) / 10 AS pct_five_star,
       p.last_rated
FROM p LEFT JOIN outlets o ON o.outlet_id = p.outlet_id
"""
