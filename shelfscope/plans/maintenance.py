"""App-table maintenance jobs, taking ``(spark, root)`` and returning the per-change outcome.

Jobs that change tables write the next ones under a new folder, never over their input. The ``*_SQL`` constants state results in DuckDB SQL where plain SQL can
state them; the sequential form jobs are checked against a one-form-at-a-time replay instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import tables as ops
from shelfscope.session import cut_lineage, new_folder
from shelfscope.sources.tables import append_new, create_tables, read_table, table_path, write_snapshot


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def output_folder(spark: SparkSession, out: str | None) -> str:
    return out or new_folder(spark, "next-tables")


def setup_app_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Create absent app tables and write the next brands table: existing brands plus absent seed brands.

    Like every job here that changes tables, it writes them to the new folder ``out``, or to one in the
    shared scratch folder, and never over its input.
    """
    out = output_folder(spark, out)
    create_tables(spark, out)
    path = table_path(out, "brands_next")
    write_snapshot(ops.insert_missing_brands(read_table(spark, root, "brands")), path)
    return spark.read.parquet(path)


def register_consumers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Status of every consumer sign-up form; accepted ones are users with a home in the next users table."""
    users, forms, gaz = _t(spark, root, "users", "form_submissions", "gazetteer")
    status, next_users = ops.register_users(users, forms, gaz)
    write_snapshot(next_users, table_path(output_folder(spark, out), "users"))
    return status


def register_owners(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Outcome of every owner sign-up form; writes the next users, outlets and outlet_brands tables."""
    forms, users, brands, gaz, outlets, links = _t(
        spark, root, "form_submissions", "users", "brands", "gazetteer", "outlets", "outlet_brands"
    )
    res = ops.owner_signups(forms, users, brands, gaz)
    out = output_folder(spark, out)
    write_snapshot(res["users"], table_path(out, "users"))
    write_snapshot(outlets.unionByName(res["outlets"]), table_path(out, "outlets"))
    write_snapshot(links.unionByName(res["outlet_brands"]), table_path(out, "outlet_brands"))
    return res["status"]


def apply_profile_edits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Status of every profile-edit form, applied one at a time; writes the next users, outlets and outlet_brands."""
    forms, users, outlets, links, brands = _t(spark, root, "form_submissions", "users", "outlets", "outlet_brands", "brands")
    res = ops.apply_profile_edits(forms, users, outlets, links, brands)
    out = output_folder(spark, out)
    for name in ("users", "outlets", "outlet_brands"):
        write_snapshot(res[name], table_path(out, name))
    return res["status"].select("submission_id", "user_id", "status")


def conform_app_schema(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write users and outlets in the current schema and list their columns."""
    out = output_folder(spark, out)
    conformed = {}
    for name in ("users", "outlets"):
        conformed[name] = ops.conform_schema(read_table(spark, root, name), ops.CONFORM_ADD[name], ops.CONFORM_DROP[name])
        write_snapshot(conformed[name], table_path(out, name))
    return ops.schema_rows(spark, conformed)


APP_TABLES = ["users", "outlets", "brands", "outlet_brands", "user_interactions", "favourite_outlets", "outlet_ratings"]


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking each key, unique, not-null and reference rule of the app tables."""
    return ops.constraint_violations({n: read_table(spark, root, n) for n in APP_TABLES})


def load_app_actions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every distinct pending app action with the table it loads into (or rejected).

    Appends new interactions and ratings (ids from action_id) to the tables in ``out`` and keeps rejected
    actions apart. Actions already there are skipped, so a rerun or a restart adds no action twice.
    """
    actions, brands = _t(spark, root, "app_actions", "brands")
    classified = cut_lineage(ops.classify_actions(actions, brands))
    out = output_folder(spark, out)
    append_new(ops.interaction_rows(classified), table_path(out, "user_interactions"), "interaction_id")
    append_new(ops.rating_rows(classified), table_path(out, "outlet_ratings"), "rating_id")
    append_new(classified.where("target = 'rejected'"), table_path(out, "rejected_actions"), "action_id")
    return classified


# ------------------------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect).

SETUP_APP_TABLES_SQL = """
WITH seed AS (SELECT * FROM (VALUES (0, 'Coca-Cola', 'cola'), (1, 'Pepsi', 'cola'), (2, 'American Cola', 'cola'),
      (3, 'RC Cola', 'cola'), (4, 'Fanta', 'fruit soda'), (5, 'Mirinda', 'fruit soda'), (6, 'La Casera', 'fruit soda'),
      (7, 'Sprite', 'fruit soda'), (8, 'Teem', 'fruit soda'), (9, 'Bigi', 'other'), (10, 'Mountain Dew', 'other'),
      (11, '7Up', 'other'), (12, 'Schweppes', 'other'), (13, 'Fayrouz', 'other')) t(pos, name, category)),
absent AS (SELECT * FROM seed WHERE name NOT IN (SELECT name FROM brands))
SELECT brand_id, name, category FROM brands
UNION ALL
SELECT ((SELECT coalesce(max(brand_id), 0) FROM brands) + row_number() OVER (ORDER BY pos))::BIGINT, name, category FROM absent
"""

REGISTER_OWNERS_SQL = """
WITH f AS (SELECT * FROM form_submissions WHERE kind = 'owner_signup'),
ex AS (SELECT email, min(user_id) AS existing_id FROM users WHERE email IS NOT NULL GROUP BY 1),
ff AS (SELECT email, arg_min(submission_id, (submitted_at, submission_id)) AS first_id FROM f
       WHERE email IS NOT NULL GROUP BY 1),
links AS (SELECT DISTINCT f.submission_id, b.brand_id FROM f, unnest(f.brands) AS u(name)
          JOIN brands b ON b.name = u.name),
n AS (SELECT submission_id, count(*) AS n FROM links GROUP BY 1)
SELECT f.submission_id, coalesce(ex.existing_id, ff.first_id, f.submission_id) AS user_id,
       CASE WHEN ex.existing_id IS NOT NULL OR ff.first_id <> f.submission_id THEN 'updated' ELSE 'inserted' END AS user_action,
       f.submission_id AS outlet_id, coalesce(n.n, 0)::INT AS n_brands
FROM f LEFT JOIN ex ON ex.email = f.email LEFT JOIN ff ON ff.email = f.email
LEFT JOIN n ON n.submission_id = f.submission_id
"""

_KEY_RULE = """
SELECT '{t}' AS table_name, '{rule}' AS rule,
       ((SELECT count(*) FROM {t} WHERE {nulls}) +
        (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM {t} WHERE NOT ({nulls}) GROUP BY {cols}) WHERE c > 1))::BIGINT AS n
"""


def _constraint_sql() -> str:
    from shelfscope.sources.tables import PRIMARY_KEYS, REFERENCES, REQUIRED_COLUMNS, UNIQUE_COLUMNS

    parts = []
    for t, cols in PRIMARY_KEYS.items():
        parts.append(_KEY_RULE.format(t=t, rule="pk", cols=", ".join(cols), nulls=" OR ".join(f"{c} IS NULL" for c in cols)))
    for t, cols in UNIQUE_COLUMNS.items():
        for c in cols:
            parts.append(_KEY_RULE.format(t=t, rule=f"unique:{c}", cols=c, nulls=f"{c} IS NULL"))
    for t, cols in REQUIRED_COLUMNS.items():
        for c in cols:
            parts.append(f"SELECT '{t}', 'not_null:{c}', (count(*) FILTER (WHERE {c} IS NULL))::BIGINT FROM {t}")
    for t, refs in REFERENCES.items():
        for c, parent, pc in refs:
            parts.append(
                f"SELECT '{t}', 'fk:{c}', count(*)::BIGINT FROM {t} WHERE {c} IS NOT NULL "
                f"AND {c} NOT IN (SELECT {pc} FROM {parent} WHERE {pc} IS NOT NULL)"
            )
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_VIOLATIONS_SQL = _constraint_sql()

LOAD_APP_ACTIONS_SQL = """
WITH a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY action_id ORDER BY received_at) AS k FROM app_actions)
           WHERE k = 1),
b AS (SELECT name, min(brand_id) AS brand_id FROM brands GROUP BY 1),
t AS (SELECT a.*, b.brand_id AS known_id,
             CASE WHEN kind IN ('patronize', 'accepted_alternative') THEN 'user_interactions'
                  WHEN kind = 'rating' AND rating BETWEEN 1 AND 5 THEN 'outlet_ratings'
                  ELSE 'rejected' END AS target
      FROM a LEFT JOIN b ON b.name = a.brand_name)
SELECT action_id, target, user_id, outlet_id,
       CASE WHEN target = 'user_interactions' THEN kind END AS action,
       CASE WHEN target = 'user_interactions' AND kind = 'accepted_alternative' THEN known_id END::BIGINT AS brand_id,
       CASE WHEN target = 'outlet_ratings' THEN rating END::INT AS rating,
       CASE WHEN target = 'outlet_ratings' THEN comment END AS comment,
       event_time
FROM t
"""
