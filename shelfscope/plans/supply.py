"""Supply and competition jobs over the app tables, taking ``(spark, root)``.

The ``*_SQL`` constants state the results in DuckDB SQL by comparing every pair of points, which is only for
checking small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import supply
from shelfscope.operators.models import score_stock_condition
from shelfscope.plans.app import _LISTS, OUTLET_ACTIVITY_TREND_SQL, _t
from shelfscope.plans.geo import _hav


def competitor_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Brands that each owned outlet lacks although competitors within 2 km stock them."""
    return supply.competitor_gaps(*_t(spark, root, "outlets", "outlet_brands", "brands"))


def unmet_demand(spark: SparkSession, root: str) -> DataFrame:
    """Per neighbourhood and brand: consumers who favour it and outlets within 2 km that stock it."""
    return supply.unmet_demand(*_t(spark, root, "gazetteer", "users", "outlets", "outlet_brands", "brands"))


def nearest_favourite(spark: SparkSession, root: str) -> DataFrame:
    """The nearest outlet that stocks each consumer's favourite drink, however far."""
    return supply.nearest_favourite(*_t(spark, root, "users", "outlets", "outlet_brands", "brands"))


def owner_dashboard_batch(spark: SparkSession, root: str) -> DataFrame:
    """Everything an owner sees about each of their outlets, with a stock-condition forecast."""
    outlets, links, brands, interactions, ratings, survey = _t(
        spark, root, "outlets", "outlet_brands", "brands", "user_interactions", "outlet_ratings", "outlet_survey"
    )
    return supply.owner_dashboard(
        outlets, links, brands, interactions, ratings, score_stock_condition(survey, outlets, links, brands)
    )


# ------------------------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect).

_STOCKED = """
s AS (SELECT DISTINCT l.outlet_id, b.brand_id, b.name AS brand FROM outlet_brands l JOIN brands b ON b.brand_id = l.brand_id),
o AS (SELECT * FROM outlets WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
"""

_RIVALS = f"""
r AS (SELECT a.owner_id, a.outlet_id, b.outlet_id AS rival_id FROM o a JOIN o b
      ON a.outlet_id <> b.outlet_id AND a.owner_id IS NOT NULL AND b.owner_id IS DISTINCT FROM a.owner_id
      AND {_hav("a.latitude", "a.longitude", "b.latitude", "b.longitude")} <= 2.0)
"""

COMPETITOR_GAPS_SQL = f"""
WITH {_STOCKED}, {_RIVALS}
SELECT r.owner_id, r.outlet_id, s.brand_id, s.brand, count(*) AS n_rivals_stocking
FROM r JOIN s ON s.outlet_id = r.rival_id
WHERE NOT EXISTS (SELECT 1 FROM s own WHERE own.outlet_id = r.outlet_id AND own.brand_id = s.brand_id)
GROUP BY ALL
"""

UNMET_DEMAND_SQL = f"""
WITH {_STOCKED},
c AS (SELECT g.*, b.brand_id, b.name AS brand,
        (SELECT count(*) FROM users u WHERE u.role = 'consumer' AND u.home_latitude = g.latitude
         AND u.home_longitude = g.longitude AND u.favourite_drink = b.name) AS n_consumers,
        (SELECT count(*) FROM o JOIN s ON s.outlet_id = o.outlet_id WHERE s.brand_id = b.brand_id
         AND {_hav("g.latitude", "g.longitude", "o.latitude", "o.longitude")} <= 2.0) AS n_outlets
      FROM gazetteer g, brands b)
SELECT area, neighbourhood, brand_id, brand, n_consumers, n_outlets, n_consumers / nullif(n_outlets, 0) FROM c
"""

NEAREST_FAVOURITE_SQL = f"""
WITH {_STOCKED},
u AS (SELECT user_id, favourite_drink, home_latitude AS lat, home_longitude AS lon FROM users
      WHERE role = 'consumer' AND home_latitude IS NOT NULL AND home_longitude IS NOT NULL
      AND favourite_drink IN (SELECT name FROM brands)),
h AS (SELECT DISTINCT favourite_drink, lat, lon FROM u),
d AS (SELECT h.*, o.outlet_id, {_hav("h.lat", "h.lon", "o.latitude", "o.longitude")} AS km
      FROM h JOIN s ON s.brand = h.favourite_drink JOIN o ON o.outlet_id = s.outlet_id),
n AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY favourite_drink, lat, lon ORDER BY km, outlet_id) = 1)
SELECT u.user_id, u.favourite_drink, n.outlet_id, n.km
FROM u LEFT JOIN n ON n.favourite_drink = u.favourite_drink AND n.lat = u.lat AND n.lon = u.lon
"""

#: Without the predicted stock condition, which is learned.
OWNER_DASHBOARD_SQL = f"""
WITH {_LISTS}, {_STOCKED}, {_RIVALS},
v AS (SELECT outlet_id, sum(n_patronize) AS n_patronize, sum(n_accepted) AS n_accepted FROM ({OUTLET_ACTIVITY_TREND_SQL}) GROUP BY 1),
t AS (SELECT outlet_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM outlet_ratings GROUP BY 1),
q AS (SELECT outlet_id, count(*) AS n FROM r GROUP BY 1)
SELECT a.owner_id, a.outlet_id, a.name, coalesce(g.brands, 'None'), coalesce(g.n, 0)::INT,
       coalesce(v.n_patronize, 0)::BIGINT, coalesce(v.n_accepted, 0)::BIGINT, coalesce(t.n_ratings, 0), t.mean_rating,
       CASE WHEN a.latitude IS NOT NULL AND a.longitude IS NOT NULL THEN coalesce(q.n, 0) END
FROM outlets a LEFT JOIN g USING (outlet_id) LEFT JOIN v USING (outlet_id) LEFT JOIN t USING (outlet_id)
LEFT JOIN q USING (outlet_id)
WHERE a.owner_id IS NOT NULL
"""
