"""App-table maintenance: SQL parity, one-at-a-time replays of the form jobs, idempotent writes."""

from __future__ import annotations

from collections import defaultdict

import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from shelfscope.operators import tables as ops
from shelfscope.plans import maintenance as M

PAIRS = [
    (M.setup_app_tables, M.SETUP_APP_TABLES_SQL),
    (M.register_owners, M.REGISTER_OWNERS_SQL),
    (M.constraint_violations, M.CONSTRAINT_VIOLATIONS_SQL),
    (M.load_app_actions, M.LOAD_APP_ACTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_sql(spark, root, duck, job, sql):
    assert_same_rows(job(spark, root), duck, sql)


def test_audit_counts_broken_rules_in_one_scan_per_table(spark, root):
    tables = {name: spark.read.parquet(f"{root}/{name}.parquet") for name in M.APP_TABLES}
    plan = ops.constraint_violations(tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == len(tables)

    def some(name, columns, rows):
        given = spark.createDataFrame(rows, columns)
        return given.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in tables[name].schema if f.name not in given.columns])

    # Made-up rows: two users share an id, one has none; an outlet and most of its brands refer to nobody.
    odd = {name: df.limit(0) for name, df in tables.items()} | {
        "users": some("users", "user_id long, email string", [(1, "a"), (1, "b"), (2, "b"), (None, None)]),
        "outlets": some("outlets", "outlet_id long, owner_id long, name string", [(1, 1, "x"), (2, 9, None), (3, None, "y")]),
        "outlet_brands": some("outlet_brands", "outlet_id long, brand_id long", [(1, 5), (1, 5), (1, 6), (8, None)]),
    }
    found = {(r.table_name, r.rule): r.n for r in ops.constraint_violations(odd).collect()}
    assert len(found) == len(ops.constraint_violations(tables).collect())
    wanted = {("users", "pk"): 3, ("users", "unique:email"): 3, ("users", "unique:display_name"): 4, ("users", "not_null:email"): 1,
              ("outlets", "pk"): 0, ("outlets", "fk:owner_id"): 1, ("outlets", "not_null:name"): 1, ("outlet_brands", "pk"): 3,
              ("outlet_brands", "fk:outlet_id"): 1, ("outlet_brands", "fk:brand_id"): 3, ("outlet_ratings", "pk"): 0}
    assert {rule: found[rule] for rule in wanted} == wanted


def _blank(v):
    return v is None or v == ""


def _forms(spark, root, kind):
    rows = spark.read.parquet(f"{root}/form_submissions.parquet").where(F.col("kind") == kind).collect()
    return sorted(rows, key=lambda r: (r.submitted_at, r.submission_id))


def test_register_consumers_equals_replay(spark, root):
    users = spark.read.parquet(f"{root}/users.parquet").select("display_name", "email").collect()
    names, emails = {u.display_name for u in users}, {u.email for u in users}
    want = {}
    for f in _forms(spark, root, "consumer_signup"):
        if _blank(f.display_name) or _blank(f.email):
            want[f.submission_id] = "invalid"
        elif f.display_name in names:
            want[f.submission_id] = "name_taken"
        elif f.email in emails:
            want[f.submission_id] = "email_taken"
        else:
            want[f.submission_id] = "accepted"
            names.add(f.display_name)
            emails.add(f.email)
    got = {r.submission_id: r.status for r in M.register_consumers(spark, root).collect()}
    assert got == want


def test_profile_edits_equal_replay(spark, root):
    users = spark.read.parquet(f"{root}/users.parquet").select("user_id", "display_name", "email").collect()
    name_of = {u.user_id: u.display_name for u in users}
    email_of = {u.user_id: u.email for u in users}
    holders = {"n": defaultdict(set), "e": defaultdict(set)}
    for u in users:
        holders["n"][u.display_name].add(u.user_id)
        holders["e"][u.email].add(u.user_id)
    want = {}
    for f in _forms(spark, root, "profile_edit"):
        uid = f.user_id
        if uid not in name_of:
            want[f.submission_id] = "unknown_user"
        elif not _blank(f.display_name) and holders["n"][f.display_name] - {uid}:
            want[f.submission_id] = "name_taken"
        elif not _blank(f.email) and holders["e"][f.email] - {uid}:
            want[f.submission_id] = "email_taken"
        else:
            want[f.submission_id] = "applied"
            if not _blank(f.display_name):
                holders["n"][name_of[uid]].discard(uid)
                name_of[uid] = f.display_name
                holders["n"][f.display_name].add(uid)
            if not _blank(f.email):
                holders["e"][email_of[uid]].discard(uid)
                email_of[uid] = f.email
                holders["e"][f.email].add(uid)
    got = {r.submission_id: r.status for r in M.apply_profile_edits(spark, root).collect()}
    assert got == want


def test_profile_edit_chain(spark):
    # Made-up users and forms: B may take A's old name only after A renames away.
    users = spark.createDataFrame(
        [(1, "consumer", "ann", "a@x"), (2, "consumer", "bob", "b@x")], "user_id long, role string, display_name string, email string"
    )
    forms = spark.createDataFrame(
        [
            (10, "profile_edit", 2, "ann", None, "2024-01-01 00:00:00"),
            (11, "profile_edit", 1, "anne", None, "2024-01-02 00:00:00"),
            (12, "profile_edit", 2, "ann", "a@x", "2024-01-03 00:00:00"),
            (13, "profile_edit", 2, "ann", None, "2024-01-04 00:00:00"),
        ],
        "submission_id long, kind string, user_id long, display_name string, email string, submitted_at string",
    ).withColumn("submitted_at", F.to_timestamp("submitted_at"))
    got = {r.submission_id: r.status for r in ops.profile_edit_status(forms, users).collect()}
    assert got == {10: "name_taken", 11: "applied", 12: "email_taken", 13: "applied"}


def test_setup_is_idempotent(spark, root, tmp_path):
    brands = spark.read.parquet(f"{root}/brands.parquet")
    once = ops.insert_missing_brands(brands)
    twice = ops.insert_missing_brands(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(M.setup_app_tables(spark, root, str(tmp_path)).collect()) == sorted(once.collect())
    assert spark.read.parquet(str(tmp_path / "outlet_ratings.parquet")).count() == 0
    assert ops.insert_missing_brands(spark.read.parquet(str(tmp_path / "brands_next.parquet"))).count() == once.count()


def test_conform_schema_is_idempotent(spark, root):
    rows = {(r.table_name, r.column_name): r.data_type for r in M.conform_app_schema(spark, root).collect()}
    assert rows[("users", "display_pic")] == "binary" and rows[("outlets", "contact_info")] == "string"
    assert ("users", "username") not in rows
    legacy = spark.createDataFrame([(1, "old")], "user_id long, username string")
    once = ops.conform_schema(legacy, ops.CONFORM_ADD["users"], ops.CONFORM_DROP["users"])
    twice = ops.conform_schema(once, ops.CONFORM_ADD["users"], ops.CONFORM_DROP["users"])
    assert once.columns == twice.columns == ["user_id", "display_name", "display_pic"]


def test_action_load_is_idempotent(spark, small_root, tmp_path):
    written = {"user_interactions": "user_interactions", "outlet_ratings": "outlet_ratings", "rejected": "rejected_actions"}
    for _ in range(2):
        loaded = {r.target: r["count"] for r in M.load_app_actions(spark, small_root, str(tmp_path)).groupBy("target").count().collect()}
        assert loaded["user_interactions"] > 0 and loaded["outlet_ratings"] > 0
        for target, name in written.items():
            assert spark.read.parquet(str(tmp_path / f"{name}.parquet")).count() == loaded[target]


def test_owner_jobs_write_next_tables(spark, small_root, tmp_path):
    M.register_owners(spark, small_root, str(tmp_path / "owners"))
    M.apply_profile_edits(spark, small_root, str(tmp_path / "edits"))
    status = M.register_consumers(spark, small_root, str(tmp_path / "consumers"))
    added = spark.read.parquet(str(tmp_path / "consumers" / "users.parquet")).join(
        spark.read.parquet(f"{small_root}/users.parquet"), "user_id", "left_anti"
    )
    accepted = {r.user_id for r in status.where("status = 'accepted'").collect()}
    assert accepted and {r.user_id for r in added.collect()} == accepted
    assert {r.role for r in added.collect()} == {"consumer"}
    users = spark.read.parquet(str(tmp_path / "owners" / "users.parquet"))
    assert users.count() == users.select("user_id").distinct().count()
    for name in ("users", "outlets", "outlet_brands"):
        assert spark.read.parquet(str(tmp_path / "edits" / f"{name}.parquet")).count() > 0
