"""Erase users from every stored table, other people's friend lists included.

Only the tables that can name a user are rewritten, through the same builders
that made them. Staged users, reviews and tips are first stored without the
users beside the warehouse and then put in the old ones' place, which removes
the old files. All other tables are built from them once more, straight into
their place, so a run that stops while it writes those can be run again with the
same requests and ends the same.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrate.functions.text import split_literal
from skyrate.plans import clean, staging, star, warehouse
from skyrate.sources.tables import read_table, stored, write_table

NO_FRIENDS = "None"
# Tables that name users, each after those that it is built from.
SOURCES = ["stg_user", "stg_review", "stg_tip"]  # all others are built from these
STAGED = ["stg_review", "stg_tip", "stg_user", "stg_user_friends", "stg_user_elite_years"]
CLEANED = ["clean_review", "clean_tip", "clean_user", "clean_user_friends", "clean_user_elite_years"]
STARS = ["dim_users", "fact_reviews"]


def without_users(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows of other users, their friend lists without the users in ``requests``.

    The rest of a list keeps its order and repeats; a list left without ids
    becomes 'None'. Only lists that name one of the users are taken apart.
    """
    row = F.sha2(F.to_json(F.struct("user_id", "friends")), 256)  # equal rows keep equal lists
    left = users.join(requests, "user_id", "left_anti").withColumn("_row", row)
    friends = left.select("_row", "friends").distinct().select("_row", F.posexplode(split_literal(F.col("friends"), staging.LIST_SEPARATOR)).alias("place", "friend"))
    gone = requests.select(F.col("user_id").alias("friend"), F.lit(True).alias("gone"))
    named = friends.join(gone, "friend").select("_row").distinct()
    kept = friends.join(named, "_row").join(gone, "friend", "left_anti").groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("place", "friend"))).alias("kept"))
    lists = named.join(kept, "_row", "left").select("_row", F.coalesce(F.array_join("kept.friend", staging.LIST_SEPARATOR), F.lit(NO_FRIENDS)).alias("_friends"))
    changed = left.join(lists, "_row", "left").withColumn("friends", F.coalesce("_friends", "friends"))
    return changed.select(*users.columns)


def rows_found(spark: SparkSession, root: str, layer: str, name: str) -> int | None:
    """Rows of a stored table; none for a table built from others that a stopped run left without files."""
    try:
        return read_table(spark, root, layer, name).count()
    except AnalysisException as error:
        if name in SOURCES or error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def erase_users(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """Erase the users with the ``user_id`` values of ``requests`` from the 28 tables under ``root``.

    Returns table_name, removed_count and row_count. Ids compare exactly;
    ids that no table knows are no error, and erasing again removes nothing.
    The requests themselves stay in the shared folder until that is cleared.
    """
    requests = stored(requests.select("user_id").where("user_id is not null").distinct(), "erasure_requests")
    layers = {warehouse.STAGING: warehouse.STAGING_TABLES, warehouse.CLEAN: warehouse.CLEAN_TABLES, warehouse.WAREHOUSE: warehouse.STAR_TABLES}
    before = {name: rows_found(spark, root, layer, name) for layer, names in layers.items() for name in names}
    stg = {name: read_table(spark, root, warehouse.STAGING, name) for name in SOURCES}
    users = stored(without_users(stg["stg_user"], requests), "users_without")
    staged = {name: stored(stg[name].join(requests, "user_id", "left_anti").select(*stg[name].columns), "without_users") for name in ("stg_review", "stg_tip")}
    staged |= {"stg_user_friends": staging.user_friends(users), "stg_user_elite_years": staging.user_elite_years(users), "stg_user": users}
    for name in STAGED:  # what reads a table that it replaces is complete beside it by now
        write_table(staged[name], root, warehouse.STAGING, name)
    cleaned = clean.clean_tables({name: read_table(spark, root, warehouse.STAGING, name) for name in warehouse.STAGING_TABLES})
    for name in CLEANED:
        write_table(cleaned[name], root, warehouse.CLEAN, name)
    stars = star.star_tables({name: read_table(spark, root, warehouse.CLEAN, name) for name in warehouse.CLEAN_TABLES})
    for name in STARS:
        write_table(stars[name], root, warehouse.WAREHOUSE, name)
    rows = []
    for layer, names in layers.items():
        for name in names:
            after = read_table(spark, root, layer, name).count()
            rows.append((name, 0 if before[name] is None else before[name] - after, after))
    return spark.createDataFrame(rows, "table_name string, removed_count long, row_count long")
