"""Build the warehouse as a release, or bring it up to date with a new delivery.

A delivery holds the business, reviewer and check-in feeds whole, and of
reviews, tips and weather only the new rows. New rows are added to the tables
that hold them; tables of a whole feed are replaced if the feed changed. All
sixteen tables are published together at the end, so a run that stops leaves
the last release as it was and can simply be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrate.plans import clean, star
from skyrate.plans.staging import staging_tables
from skyrate.sources.inputs import Inputs
from skyrate.sources.releases import ReleasedTables, content_digest

# The clean tables that come from each feed.
WHOLE_FEEDS = {
    "business": ["clean_business", "clean_business_attributes", "clean_business_hours", "clean_business_category"],
    "checkin": ["clean_checkin", "clean_checkin_details"],
    "reviewer": ["clean_user", "clean_user_friends", "clean_user_elite_years"],
}
ADDED_FEEDS = {"review": ["clean_review"], "tip": ["clean_tip"], "weather": ["clean_weather"]}


def moved_businesses(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids of businesses whose city isn't what it was, new and dropped ones with a city included."""

    def cities(business: DataFrame, name: str) -> DataFrame:
        return business.groupBy("business_id").agg(F.sort_array(F.collect_list(F.struct("city"))).alias(name))  # one row per listing of the id

    both = cities(before, "old").join(cities(after, "new"), "business_id", "full")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select("business_id")


def refresh_release(store: ReleasedTables, inputs: Inputs, anew: bool = False) -> int:
    """Publish the warehouse with this delivery added; returns the version that is then current.

    ``inputs`` has the six feeds as attributes. A feed is known by the digest
    of its rows: one that was loaded before adds nothing. ``anew`` leaves out
    all earlier deliveries, for a full rebuild.
    """
    last = None if anew else store.latest()
    tables = dict(last.tables) if last else {}
    loaded = list(last.loaded) if last else []
    feeds = {name: f"{name} {content_digest(getattr(inputs, name))}" for name in (*WHOLE_FEEDS, *ADDED_FEEDS)}
    changed = [name for name, digest in feeds.items() if digest not in loaded]
    if not changed:
        return last.version

    planned = clean.clean_tables(staging_tables(inputs))
    fresh = store.write({t: planned[t] for name in changed for t in (WHOLE_FEEDS | ADDED_FEEDS)[name]})
    old = {t: store.open(tables[t]) for t in ("clean_business", "fact_reviews") if t in tables}
    for name in changed:
        for t in (WHOLE_FEEDS | ADDED_FEEDS)[name]:
            tables[t] = fresh[t] if name in WHOLE_FEEDS else tables.get(t, []) + fresh[t]
    now = {t: store.open(folders) for t, folders in tables.items() if t.startswith("clean")}

    stars = {}
    if "business" in changed:
        stars["dim_business"] = star.build_dim_business(now["clean_business"], now["clean_business_category"])
    if "reviewer" in changed:
        stars["dim_users"] = star.build_dim_users(now["clean_user"])
    if "weather" in changed:
        stars["dim_weather"] = star.build_dim_weather(store.open(fresh["clean_weather"]))
    if "review" in changed:
        stars["fact_reviews"] = star.build_fact_reviews(store.open(fresh["clean_review"]), now["clean_business"])
    written = store.write(stars)
    if "business" in changed and "fact_reviews" in old:
        tables["fact_reviews"] = moved_facts(store, last.tables, old, now["clean_business"])
    for t, folders in written.items():
        tables[t] = tables.get(t, []) + folders if t in ("dim_weather", "fact_reviews") else folders
    kept = [entry for entry in loaded if entry.split()[0] not in WHOLE_FEEDS or entry.split()[0] not in changed]
    return store.publish(tables, kept + [feeds[name] for name in changed])


def moved_facts(store: ReleasedTables, before: dict[str, list[str]], old: dict[str, DataFrame], business: DataFrame) -> list[str]:
    """The folders of earlier facts; written anew only if they hold reviews of businesses that moved."""
    moved = moved_businesses(old["clean_business"], business)
    reviews = store.open(before["clean_review"]).join(moved, "business_id", "left_semi")
    if reviews.isEmpty():
        return before["fact_reviews"]
    stay = old["fact_reviews"].join(moved, "business_id", "left_anti")
    return store.write({"fact_reviews": stay.unionByName(star.build_fact_reviews(reviews, business))})["fact_reviews"]


def table_counts(store: ReleasedTables) -> dict[str, int]:
    """Rows of each table that a reader finds now."""
    return {name: df.count() for name, df in store.tables().items()}


def refresh_warehouse(spark: SparkSession, input_dir: str, root: str) -> dict[str, int]:
    """Add the delivery in ``input_dir`` to the warehouse under ``root``; rows of each table afterwards."""
    store = ReleasedTables(spark, root)
    refresh_release(store, Inputs(spark, input_dir))
    return table_counts(store)
