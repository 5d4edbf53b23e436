"""Batch maintenance of the app tables: seeding brands, sign-ups, owner upserts, profile edits,
loading app actions, schema conformance and constraint audits.

Each job takes the current tables and a batch of changes and returns the next table (or a
per-change status table); writers put the next snapshot at a new path and never overwrite their
own input. Ids come with the batch, so a retried job produces the same rows.

Forms are defined to be applied one at a time in (submitted_at, submission_id) order, and a
form's outcome can depend on earlier forms' outcomes. Rather than replaying forms one by one,
the status of every form is recomputed from the previous pass's outcomes with group minima and
windows, until nothing changes. By induction on the order, after pass i the first i forms are
right, so the loop ends at the sequential answer; in practice after a few passes, since only
chains of clashing forms need more than one. No pass pairs forms with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.constants import SEED_BRANDS
from shelfscope.operators.geo import geocode
from shelfscope.session import broadcast_if_small, cut_lineage
from shelfscope.sources.tables import APP_SCHEMAS, PRIMARY_KEYS, REFERENCES, REQUIRED_COLUMNS, UNIQUE_COLUMNS

WELL_STOCKED = "Well stocked"
MAX_BROADCAST_BRANDS = 1_000_000


def _order() -> Column:
    return F.struct(F.col("submitted_at"), F.col("submission_id"))


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


# ------------------------------------------------------------------ brands


def insert_missing_brands(brands: DataFrame, seed: Sequence[tuple[str, str]] = SEED_BRANDS) -> DataFrame:
    """The next brands table: existing rows unchanged plus absent seed names, numbered after the max id."""
    spark = brands.sparkSession
    seed_df = spark.createDataFrame(
        [(i, name, cat) for i, (name, cat) in enumerate(seed)], "seed_pos int, name string, category string"
    )
    absent = seed_df.join(brands.select("name"), "name", "left_anti")
    top = brands.agg(F.coalesce(F.max("brand_id"), F.lit(0)).alias("m")).first()["m"]
    numbered = absent.withColumn("brand_id", (F.lit(top) + F.row_number().over(Window.orderBy("seed_pos"))).cast("bigint"))
    return brands.select("brand_id", "name", "category").unionByName(numbered.select("brand_id", "name", "category"))


# ------------------------------------------------------------------ consumer sign-ups


def consumer_signup_status(
    forms: DataFrame, users: DataFrame, gazetteer: DataFrame, materialize: Callable = cut_lineage
) -> DataFrame:
    """Per consumer sign-up form: status, user_id and home coordinates (null unless accepted).

    ``invalid`` (blank name or email), else ``name_taken`` by an existing user or an earlier
    accepted form (exact text), else ``email_taken`` likewise, else ``accepted``.
    """
    f = forms.where(F.col("kind") == "consumer_signup").withColumn("k", _order())
    names = users.select("display_name").distinct().withColumn("name_held", F.lit(True))
    emails = users.select("email").distinct().withColumn("email_held", F.lit(True))
    f = f.join(names, "display_name", "left").join(emails, "email", "left")
    f = f.withColumns(
        {
            "invalid": _blank(F.col("display_name")) | _blank(F.col("email")),
            "name_held": F.coalesce(F.col("name_held"), F.lit(False)),
            "email_held": F.coalesce(F.col("email_held"), F.lit(False)),
        }
    )
    f = materialize(f.withColumn("status", F.when(F.col("invalid"), "invalid").otherwise("accepted")))

    while True:
        acc = f.where(F.col("status") == "accepted")
        first_name = acc.groupBy("display_name").agg(F.min("k").alias("kn"))
        first_email = acc.groupBy("email").agg(F.min("k").alias("ke"))
        nxt = f.join(first_name, "display_name", "left").join(first_email, "email", "left")
        nxt = nxt.withColumn(
            "new",
            F.when(F.col("invalid"), "invalid")
            .when(F.col("name_held") | F.coalesce(F.col("kn") < F.col("k"), F.lit(False)), "name_taken")
            .when(F.col("email_held") | F.coalesce(F.col("ke") < F.col("k"), F.lit(False)), "email_taken")
            .otherwise("accepted"),
        )
        nxt = materialize(nxt)
        changed = nxt.where(F.col("new") != F.col("status")).limit(1).count()
        f = nxt.drop("status", "kn", "ke").withColumnRenamed("new", "status")
        if not changed:
            break

    geo = geocode(f, gazetteer)
    ok = F.col("status") == "accepted"
    return geo.select(
        "submission_id",
        "status",
        F.when(ok, F.col("submission_id")).alias("user_id"),
        F.when(ok, F.col("latitude")).alias("home_latitude"),
        F.when(ok, F.col("longitude")).alias("home_longitude"),
        "display_name", "email", "password_hash", "favourite_drink", "submitted_at",
    )


def register_users(users: DataFrame, forms: DataFrame, gazetteer: DataFrame, materialize: Callable = cut_lineage) -> tuple[DataFrame, DataFrame]:
    """(status per form, next users table with the accepted forms appended as consumers)."""
    status = consumer_signup_status(forms, users, gazetteer, materialize)
    new = status.where(F.col("status") == "accepted").select(
        F.col("user_id").cast("bigint"),
        F.lit("consumer").alias("role"),
        F.lit(None).cast("string").alias("sub_role"),
        "display_name", "email", "password_hash",
        F.lit(None).cast("binary").alias("display_pic"),
        "favourite_drink", "home_latitude", "home_longitude",
        F.col("submitted_at").alias("created_at"),
        F.col("submitted_at").alias("updated_at"),
    )
    cols = APP_SCHEMAS["users"].fieldNames()
    return status.select("submission_id", "status", "user_id", "home_latitude", "home_longitude"), users.select(*cols).unionByName(new)


# ------------------------------------------------------------------ owner sign-ups


def owner_signups(
    forms: DataFrame, users: DataFrame, brands: DataFrame, gazetteer: DataFrame
) -> dict[str, DataFrame]:
    """Owner sign-up forms: upsert the owner by email and register one outlet per form.

    Returns ``status`` (submission_id, user_id, user_action, outlet_id, n_brands) and the next
    ``users``, ``outlets`` and ``outlet_brands`` rows to add or change.
    """
    f = forms.where(F.col("kind") == "owner_signup").withColumn("k", _order())
    existing = users.where(F.col("email").isNotNull()).groupBy("email").agg(F.min("user_id").alias("existing_id"))
    first_form = f.where(F.col("email").isNotNull()).groupBy("email").agg(
        F.min_by(F.col("submission_id"), F.col("k")).alias("first_id")
    )
    f = f.join(existing, "email", "left").join(first_form, "email", "left")
    user_id = F.coalesce(F.col("existing_id"), F.col("first_id"), F.col("submission_id"))
    action = F.when(F.col("existing_id").isNotNull() | (F.col("first_id") != F.col("submission_id")), "updated").otherwise("inserted")
    f = f.withColumns({"user_id": user_id, "user_action": action})

    known = broadcast_if_small(brands.select("brand_id", "name"), MAX_BROADCAST_BRANDS)
    links = (
        f.select("submission_id", "submitted_at", F.explode(F.array_distinct("brands")).alias("name"))
        .join(known, "name")
        .select(
            F.col("submission_id").alias("outlet_id"), "brand_id", F.lit(WELL_STOCKED).alias("stock_status"),
            F.col("submitted_at").alias("last_updated"),
        )
        .distinct()
    )
    counts = links.groupBy("outlet_id").agg(F.count(F.lit(1)).cast("int").alias("n_brands"))
    status = f.join(counts, F.col("submission_id") == F.col("outlet_id"), "left").select(
        "submission_id", "user_id", "user_action", F.col("submission_id").alias("outlet_id"),
        F.coalesce(F.col("n_brands"), F.lit(0)).cast("int").alias("n_brands"),
    )
    located = geocode(f, gazetteer)
    new_outlets = located.select(
        F.col("submission_id").alias("outlet_id"), F.col("business_name").alias("name"), F.col("user_id").alias("owner_id"),
        F.lit(None).cast("binary").alias("display_pic"), "outlet_type", "latitude", "longitude",
        F.lit(True).alias("is_mapped"), "contact_info",
        F.col("submitted_at").alias("created_at"), F.col("submitted_at").alias("updated_at"),
    )
    inserted = located.where(F.col("user_action") == "inserted").select(
        F.col("user_id").cast("bigint"), F.lit("owner").alias("role"), F.col("outlet_type").alias("sub_role"),
        "display_name", "email", "password_hash", F.lit(None).cast("binary").alias("display_pic"),
        F.lit(None).cast("string").alias("favourite_drink"), F.lit(None).cast("double").alias("home_latitude"),
        F.lit(None).cast("double").alias("home_longitude"),
        F.col("submitted_at").alias("created_at"), F.col("submitted_at").alias("updated_at"),
    )
    # Updated owners take the display name of their last non-empty form.
    renames = f.where(~_blank(F.col("display_name"))).groupBy("user_id").agg(
        F.max_by(F.col("display_name"), F.col("k")).alias("new_name"), F.max("submitted_at").alias("touched")
    )
    cols = APP_SCHEMAS["users"].fieldNames()
    kept = users.select(*cols).join(renames, "user_id", "left").select(
        *[
            F.coalesce(F.col("new_name"), F.col("display_name")).alias("display_name") if c == "display_name"
            else F.coalesce(F.col("touched"), F.col("updated_at")).alias("updated_at") if c == "updated_at"
            else F.col(c)
            for c in cols
        ]
    )
    inserted = inserted.join(renames, "user_id", "left").select(
        *[F.coalesce(F.col("new_name"), F.col("display_name")).alias("display_name") if c == "display_name" else F.col(c) for c in cols]
    )
    return {"status": status, "users": kept.unionByName(inserted), "outlets": new_outlets, "outlet_brands": links}


# ------------------------------------------------------------------ profile edits


def _holders_taken(edits: DataFrame, users: DataFrame, field: str, new: str, before: str) -> DataFrame:
    """Per edit: whether another user holds the requested value of ``field`` at the edit's time.

    A sweep per value: the initial holders, then every applied change (release of the old value,
    take of the new one), and the edits asking for that value, ordered by time; a running sum
    counts the holders each edit sees. Only values some edit asks for are swept.
    """
    asked = edits.where(~_blank(F.col(new))).select(F.col(new).alias("v")).distinct()
    initial = users.select(F.col(field).alias("v")).join(asked, "v", "left_semi").select(
        "v", F.lit(None).cast("struct<submitted_at:timestamp,submission_id:bigint>").alias("k"),
        F.lit(0).alias("q"), F.lit(1).alias("delta"), F.lit(None).cast("bigint").alias("submission_id"),
    )
    applied = edits.where((F.col("status") == "applied") & ~_blank(F.col(new)))
    takes = applied.select(F.col(new).alias("v"), "k", F.lit(1).alias("q"), F.lit(1).alias("delta"), F.lit(None).cast("bigint").alias("submission_id"))
    releases = applied.select(F.col(before).alias("v"), "k", F.lit(1).alias("q"), F.lit(-1).alias("delta"), F.lit(None).cast("bigint").alias("submission_id"))
    queries = edits.where(~_blank(F.col(new))).select(F.col(new).alias("v"), "k", F.lit(0).alias("q"), F.lit(0).alias("delta"), "submission_id")
    events = initial.unionByName(takes).unionByName(releases.join(asked, "v", "left_semi")).unionByName(queries)
    w = Window.partitionBy("v").orderBy(F.col("k").asc_nulls_first(), "q").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = events.withColumn("holders", F.sum("delta").over(w)).where(F.col("submission_id").isNotNull())
    return swept.select("submission_id", "holders")


def profile_edit_status(
    forms: DataFrame, users: DataFrame, materialize: Callable = cut_lineage
) -> DataFrame:
    """Per profile-edit form: submission_id, user_id, status and the values it would set."""
    e = forms.where(F.col("kind") == "profile_edit").withColumn("k", _order())
    known = users.select("user_id", F.col("display_name").alias("name0"), F.col("email").alias("email0"), "role")
    e = e.join(known, "user_id", "left").withColumn("known", F.col("role").isNotNull())
    e = materialize(e.withColumn("status", F.when(F.col("known"), "applied").otherwise("unknown_user")))
    by_user = Window.partitionBy("user_id").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    while True:
        ok = F.col("status") == "applied"
        cur = e.withColumns(
            {
                "name_before": F.coalesce(
                    F.last(F.when(ok & ~_blank(F.col("display_name")), F.col("display_name")), ignorenulls=True).over(by_user),
                    F.col("name0"),
                ),
                "email_before": F.coalesce(
                    F.last(F.when(ok & ~_blank(F.col("email")), F.col("email")), ignorenulls=True).over(by_user),
                    F.col("email0"),
                ),
            }
        )
        cur = materialize(cur)
        names = _holders_taken(cur, users, "display_name", "display_name", "name_before").withColumnRenamed("holders", "hn")
        emails = _holders_taken(cur, users, "email", "email", "email_before").withColumnRenamed("holders", "he")
        nxt = cur.join(names, "submission_id", "left").join(emails, "submission_id", "left")
        self_name = (F.col("name_before") == F.col("display_name")).cast("int")
        self_email = (F.col("email_before") == F.col("email")).cast("int")
        new = (
            F.when(~F.col("known"), "unknown_user")
            .when(~_blank(F.col("display_name")) & (F.coalesce(F.col("hn"), F.lit(0)) - F.coalesce(self_name, F.lit(0)) > 0), "name_taken")
            .when(~_blank(F.col("email")) & (F.coalesce(F.col("he"), F.lit(0)) - F.coalesce(self_email, F.lit(0)) > 0), "email_taken")
            .otherwise("applied")
        )
        nxt = materialize(nxt.withColumn("new", new).drop("hn", "he", "name_before", "email_before"))
        changed = nxt.where(F.col("new") != F.col("status")).limit(1).count()
        e = nxt.drop("status").withColumnRenamed("new", "status")
        if not changed:
            return e


def apply_profile_edits(
    forms: DataFrame, users: DataFrame, outlets: DataFrame, outlet_brands: DataFrame, brands: DataFrame,
    materialize: Callable = cut_lineage,
) -> dict[str, DataFrame]:
    """Apply profile edits in order: status per form, and the next users, outlets and outlet_brands."""
    e = profile_edit_status(forms, users, materialize)
    status = e.select("submission_id", "user_id", "status")
    applied = e.where(F.col("status") == "applied")

    def last_set(col: str, cond: Column | None = None) -> Column:
        ok = ~_blank(F.col(col)) if cond is None else (~_blank(F.col(col)) & cond)
        return F.max_by(F.when(ok, F.col(col)), F.when(ok, F.col("k")))

    per_user = applied.groupBy("user_id").agg(
        last_set("display_name").alias("n_name"),
        last_set("email").alias("n_email"),
        last_set("favourite_drink", F.col("role") == "consumer").alias("n_fav"),
        F.max("submitted_at").alias("n_updated"),
        last_set("business_name", F.col("role") == "owner").alias("n_business"),
        F.max_by(F.when(F.col("brands").isNotNull() & (F.col("role") == "owner"), F.col("brands")),
                 F.when(F.col("brands").isNotNull() & (F.col("role") == "owner"), F.col("k"))).alias("n_brands"),
    )
    cols = APP_SCHEMAS["users"].fieldNames()
    swaps = {"display_name": "n_name", "email": "n_email", "favourite_drink": "n_fav", "updated_at": "n_updated"}
    next_users = users.select(*cols).join(per_user, "user_id", "left").select(
        *[F.coalesce(F.col(swaps[c]), F.col(c)).alias(c) if c in swaps else F.col(c) for c in cols]
    )
    first_outlet = outlets.where(F.col("owner_id").isNotNull()).groupBy(F.col("owner_id").alias("user_id")).agg(
        F.min("outlet_id").alias("outlet_id")
    )
    targets = first_outlet.join(per_user, "user_id").select("outlet_id", "n_business", "n_brands")
    ocols = APP_SCHEMAS["outlets"].fieldNames()
    next_outlets = outlets.select(*ocols).join(targets.select("outlet_id", "n_business"), "outlet_id", "left").select(
        *[F.coalesce(F.col("n_business"), F.col("name")).alias("name") if c == "name" else F.col(c) for c in ocols]
    )
    replaced = targets.where(F.col("n_brands").isNotNull())
    known = broadcast_if_small(brands.select("brand_id", "name"), MAX_BROADCAST_BRANDS)
    new_links = (
        replaced.select("outlet_id", F.explode(F.array_distinct("n_brands")).alias("name"))
        .join(known, "name")
        .select("outlet_id", "brand_id", F.lit(WELL_STOCKED).alias("stock_status"), F.lit(None).cast("timestamp").alias("last_updated"))
        .distinct()
    )
    bcols = APP_SCHEMAS["outlet_brands"].fieldNames()
    next_links = outlet_brands.select(*bcols).join(replaced.select("outlet_id"), "outlet_id", "left_anti").unionByName(new_links)
    return {"status": status, "users": next_users, "outlets": next_outlets, "outlet_brands": next_links}


def replace_assortment(outlet_brands: DataFrame, brands: DataFrame, selections: DataFrame) -> DataFrame:
    """Replace each selected outlet's links by its chosen brand names; an empty list clears, null keeps."""
    chosen = selections.where(F.col("brands").isNotNull())
    known = broadcast_if_small(brands.select("brand_id", "name"), MAX_BROADCAST_BRANDS)
    new_links = (
        chosen.select("outlet_id", F.explode(F.array_distinct("brands")).alias("name"))
        .join(known, "name")
        .select("outlet_id", "brand_id", F.lit(WELL_STOCKED).alias("stock_status"), F.lit(None).cast("timestamp").alias("last_updated"))
        .distinct()
    )
    bcols = APP_SCHEMAS["outlet_brands"].fieldNames()
    return outlet_brands.select(*bcols).join(chosen.select("outlet_id"), "outlet_id", "left_anti").unionByName(new_links)


# ------------------------------------------------------------------ app actions

ACTION_COLUMNS = ["action_id", "target", "user_id", "outlet_id", "action", "brand_id", "rating", "comment", "event_time"]


def classify_actions(actions: DataFrame, brands: DataFrame) -> DataFrame:
    """One row per distinct action_id (its earliest-received copy) with its target table.

    patronize and accepted_alternative go to the interaction log (the brand looked up by exact
    name); ratings from 1 to 5 go to the ratings table; anything else is rejected.
    """
    first = actions.groupBy("action_id").agg(F.min_by(F.struct(*[c for c in actions.columns if c != "action_id"]), F.col("received_at")).alias("a"))
    first = first.select("action_id", "a.*")
    known = broadcast_if_small(
        brands.groupBy("name").agg(F.min("brand_id").alias("known_id")), MAX_BROADCAST_BRANDS
    )
    return label_actions(first.join(known, F.col("brand_name") == F.col("name"), "left"))


def label_actions(df: DataFrame) -> DataFrame:
    """Target and output columns for deduplicated actions that carry ``known_id`` for their brand."""
    kind = F.col("kind")
    target = (
        F.when(kind.isin("patronize", "accepted_alternative"), "user_interactions")
        .when((kind == "rating") & F.col("rating").between(1, 5), "outlet_ratings")
        .otherwise("rejected")
    )
    df = df.withColumn("target", target)
    inter = F.col("target") == "user_interactions"
    rated = F.col("target") == "outlet_ratings"
    return df.select(
        "action_id", "target", "user_id", "outlet_id",
        F.when(inter, kind).alias("action"),
        F.when(inter & (kind == "accepted_alternative"), F.col("known_id")).cast("bigint").alias("brand_id"),
        F.when(rated, F.col("rating")).cast("int").alias("rating"),
        F.when(rated, F.col("comment")).alias("comment"),
        "event_time",
    )


def interaction_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("target") == "user_interactions").select(
        F.col("action_id").alias("interaction_id"), "user_id", "brand_id", "outlet_id", "action", F.col("event_time").alias("timestamp")
    )


def rating_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("target") == "outlet_ratings").select(
        F.col("action_id").alias("rating_id"), "outlet_id", "user_id", "rating", "comment", F.col("event_time").alias("timestamp")
    )


# ------------------------------------------------------------------ schema and constraints

CONFORM_ADD = {
    "users": [("display_name", T.StringType()), ("display_pic", T.BinaryType())],
    "outlets": [("display_pic", T.BinaryType()), ("contact_info", T.StringType())],
}
CONFORM_DROP = {"users": ["username"], "outlets": []}


def conform_schema(df: DataFrame, add: Sequence[tuple[str, T.DataType]], drop: Sequence[str]) -> DataFrame:
    """Add absent columns as typed nulls and drop retired ones; a second run changes nothing."""
    present = set(df.columns)
    out = df.withColumns({name: F.lit(None).cast(t) for name, t in add if name not in present})
    return out.drop(*[c for c in drop if c in present])


def schema_rows(spark, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, data_type) for every column of the given tables."""
    rows = [(t, f.name, f.dataType.simpleString()) for t, df in tables.items() for f in df.schema.fields]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string")


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each key, unique, not-null and reference rule: (table_name, rule, n).

    Every table is read once. Each row names the values that its rules look at, a column's values in one domain whether
    they identify a row or refer to one. Equal values are counted before they meet, so a value that a third of all rows
    refer to arrives as one row per task; a missing value breaks a rule by itself.
    """
    rules: list[tuple[int, str, str]] = []
    facts = []
    for table, df in tables.items():
        known = []

        def look(rule: str, domain: str, identifies: bool, key: Column, when: Column | None = None, table=table, known=known) -> None:
            fact = F.struct(F.lit(len(rules)).alias("id"), F.lit(domain).alias("domain"), F.lit(identifies).alias("identifies"), key.alias("key"))
            known.append(fact if when is None else F.when(when, fact))
            rules.append((len(rules), table, rule))

        for rule, cols in [("pk", PRIMARY_KEYS[table]), *((f"unique:{c}", [c]) for c in UNIQUE_COLUMNS.get(table, []))]:
            text = F.col(cols[0]).cast("string") if len(cols) == 1 else F.to_json(F.array(*[F.col(c).cast("string") for c in cols]))
            look(rule, f"{table}.{'+'.join(cols)}", True, F.when(~reduce(or_, [F.isnull(c) for c in cols]), text))
        for c in REQUIRED_COLUMNS.get(table, []):
            look(f"not_null:{c}", "", False, F.lit(None).cast("string"), F.isnull(c))
        for c, parent, parent_key in REFERENCES.get(table, []):
            look(f"fk:{c}", f"{parent}.{parent_key}", False, F.col(c).cast("string"), F.isnotnull(c))
        facts.append(df.select(F.inline(F.array_compact(F.array(*known)))))
    counted = reduce(DataFrame.unionByName, facts).groupBy("domain", "key", "id", "identifies").agg(F.count("*").alias("n"))
    # A handful of rows per value: one for each rule that looks at it.
    exists = F.max("identifies").over(Window.partitionBy("domain", "key"))
    breaks = F.isnull("key") | F.when(F.col("identifies"), F.col("n") > 1).otherwise(~F.col("exists"))
    found = counted.withColumn("exists", exists).where(breaks).groupBy("id").agg(F.sum("n").alias("n"))
    names = next(iter(tables.values())).sparkSession.createDataFrame(rules, "id int, table_name string, rule string")
    return names.join(found, "id", "left").select("table_name", "rule", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
