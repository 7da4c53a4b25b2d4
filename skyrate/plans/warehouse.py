"""End-to-end jobs: load the staging layer, build the warehouse, export, JDBC.

Layout under one root folder (a shared location on a cluster)::

    <root>/staging/stg_*      twelve staging tables
    <root>/clean/clean_*      twelve clean tables
    <root>/dwh/dim_*, fact_*  the star schema

Each table is replaced whole on every run and registered in the session
catalog as ``<layer>.<table>``. Jobs run in dependency order inside one
application; a rerun over the folders of a stopped run simply replaces them.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyrate.plans import clean, staging, star
from skyrate.session import run_folder
from skyrate.sources.csv_export import read_csv_export, write_csv_gzip
from skyrate.sources.inputs import SCHEMAS, Inputs, format_of
from skyrate.sources.jdbc import ensure_schemas, key_ranges, read_jdbc, replace_table, write_jdbc
from skyrate.sources.tables import key_group, read_table, table_path, validate_all, write_grouped, write_tables

STAGING = "staging"
CLEAN = "clean"
WAREHOUSE = "dwh"

STAGING_TABLES = [
    "stg_business",
    "stg_business_attributes",
    "stg_business_hours",
    "stg_business_category",
    "stg_checkin",
    "stg_checkin_details",
    "stg_review",
    "stg_tip",
    "stg_user",
    "stg_user_friends",
    "stg_user_elite_years",
    "stg_weather",
]
CLEAN_TABLES = [
    "clean_business",
    "clean_business_attributes",
    "clean_business_hours",
    "clean_business_category",
    "clean_checkin",
    "clean_checkin_details",
    "clean_review",
    "clean_tip",
    "clean_user",
    "clean_user_friends",
    "clean_user_elite_years",
    "clean_weather",
]
STAR_TABLES = ["dim_business", "dim_users", "dim_weather", "fact_reviews"]

# Clean tables whose columns come from strict casts (times, days, numbers,
# repaired years); the weather table is checked through its unsorted form.
STRICT_CAST_TABLES = ["clean_checkin_details", "clean_review", "clean_tip", "clean_user", "clean_user_elite_years"]

COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])


def _counts(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, COUNT_SCHEMA)


def check_inputs(inputs: Inputs) -> None:
    """Fail before any write when an input or a column of it is missing or its stored types disagree.

    Of parquet only the footers are read; of JSON and CSV all rows, to find their fields.
    """
    spark, input_dir = inputs.spark, inputs.input_dir
    for name, declared in SCHEMAS.items():
        if format_of(name, inputs.fmt) != "parquet":
            getattr(inputs, name)
            continue
        stored = spark.read.parquet(f"{input_dir.rstrip('/')}/{name}.parquet").schema
        have = {f.name: f.dataType for f in stored.fields}
        for f in declared.fields:
            if f.name not in have:
                raise ValueError(f"{name} has no column {f.name}")
            if have[f.name].simpleString() != f.dataType.simpleString():
                raise ValueError(f"{name}.{f.name} is stored as {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")


def load_staging_into(spark: SparkSession, input_dir: str, root: str, fmt: str | dict[str, str] = "parquet") -> list[tuple[str, int]]:
    """Read the six inputs and replace the twelve staging tables.

    ``fmt`` is the input format: parquet, json (JSON Lines) or csv; or a
    format per input, such as ``{"weather": "csv", "review": "json"}``, with
    parquet for those not named. Staging counts as loaded once all of its
    tables are.
    """
    inputs = Inputs(spark, input_dir, fmt)
    check_inputs(inputs)
    _mark_staging(spark, root, False)
    # Business, check-in and user rows each feed several staging tables; keep
    # them (memory, spilling to disk) so each is scanned once, then release.
    shared = {name: getattr(inputs, name).persist(StorageLevel.MEMORY_AND_DISK) for name in ("business", "checkin", "reviewer")}
    try:
        counts = write_tables(staging.staging_tables(inputs, shared), root, STAGING)
    finally:
        for df in shared.values():
            df.unpersist()
    _mark_staging(spark, root, True)
    return counts


def _mark_staging(spark: SparkSession, root: str, loaded: bool) -> None:
    spark.createDataFrame([(loaded,)], "loaded boolean").coalesce(1).write.mode("overwrite").parquet(table_path(root, STAGING, "load_state"))


def _staging_frames(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, STAGING, name) for name in STAGING_TABLES}


def _staging_present(spark: SparkSession, root: str) -> bool:
    """Whether a load has finished; read errors other than a missing or unfinished mark are raised."""
    try:
        return [r.loaded for r in read_table(spark, root, STAGING, "load_state").collect()] == [True]
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False


def build_warehouse_from(spark: SparkSession, input_dir: str, root: str) -> list[tuple[str, int]]:
    """Build the clean layer and the star schema from the staging tables under ``root``.

    Staging is loaded first when absent. Every table is checked for values
    that do not cast before any table is replaced, so a bad value fails the
    job and leaves the previous build intact. The star schema reads the
    stored clean tables, so each table is built only after its inputs exist.
    """
    if not _staging_present(spark, root):
        load_staging_into(spark, input_dir, root)
    stg = _staging_frames(spark, root)
    planned = clean.clean_tables(stg)
    typed_weather = clean.weather_typed(stg["stg_weather"])
    checked = [planned[name] for name in STRICT_CAST_TABLES] + [typed_weather, star.build_dim_weather(typed_weather)]
    validate_all(checked)
    counts = write_tables({name: planned[name] for name in CLEAN_TABLES}, root, CLEAN)
    stored = {name: read_table(spark, root, CLEAN, name) for name in CLEAN_TABLES}
    stars = star.star_tables(stored)
    counts += write_tables({name: stars[name] for name in STAR_TABLES}, root, WAREHOUSE)
    return counts


def load_staging(spark: SparkSession, input_dir: str, root: str | None = None, fmt: str | dict[str, str] = "parquet") -> DataFrame:
    """Load the six inputs into the twelve staging tables; one (table, rows) row each."""
    return _counts(spark, load_staging_into(spark, input_dir, root or run_folder(spark, "warehouse"), fmt))


def build_warehouse(spark: SparkSession, input_dir: str, root: str | None = None) -> DataFrame:
    """Build the twelve clean and four star tables; one (table, rows) row each."""
    return _counts(spark, build_warehouse_from(spark, input_dir, root or run_folder(spark, "warehouse")))


def rerun_warehouse(spark: SparkSession, input_dir: str, root: str) -> DataFrame:
    """Run the load and the build again over ``root`` (for example after a stopped run).

    Tables are replaced whole, leftover folders are overwritten and catalog
    entries are recreated from the folders, so the result equals one clean
    run. Returns the 28 (table, rows) pairs.
    """
    counts = load_staging_into(spark, input_dir, root) + build_warehouse_from(spark, input_dir, root)
    return _counts(spark, counts)


GROUPED = "by_business"


def store_tables_by_business(spark: SparkSession, input_dir: str, root: str | None = None, groups: int = 32) -> DataFrame:
    """Store listings, reviews, tips and check-ins in groups of businesses; the stored rows per table and business.

    The tables ``by_business.clean_*`` share their groups, so joins by business
    need no shuffle. A business's group depends on its id and on ``groups``,
    which should stay the same for the life of the tables: choose it so that a
    group of the largest table fits a task.
    """
    inputs, root = Inputs(spark, input_dir), root or run_folder(spark, "by_business")
    stg = staging.staging_tables(inputs)
    tables = clean.clean_tables(stg)
    counts = []
    for name in ("clean_business", "clean_review", "clean_tip", "clean_checkin"):
        stored = write_grouped(tables[name], root, GROUPED, name, "business_id", groups)
        counts.append(stored.groupBy("business_id").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "business_id", key_group("business_id", groups).alias("business_group"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


EXPORT_DATASETS = ["business", "checkin", "review", "tip", "user"]


def export_frames(inputs: Inputs) -> dict[str, DataFrame]:
    """The five feeds as exported: business flattened, check-ins with their id."""
    return {
        "business": staging.business_flat(inputs.business),
        "checkin": staging.checkin_records(inputs.checkin),
        "review": inputs.review,
        "tip": inputs.tip,
        "user": inputs.reviewer,
    }


def export_feeds_csv(spark: SparkSession, input_dir: str, out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Export the five feeds as gzip ';'-separated CSV folders; existing folders are kept.

    The feeds are read in ``fmt`` (parquet, or json for JSON Lines as
    delivered). Returns one (dataset, row_count) row per folder, counted by
    reading the folder back with the export settings.
    """
    out_dir = (out_dir or run_folder(spark, "exports")).rstrip("/")
    rows = []
    for name, df in export_frames(Inputs(spark, input_dir, fmt)).items():
        path = f"{out_dir}/{name}"
        write_csv_gzip(df, path, mode="ignore")
        rows.append((name, read_csv_export(spark, path, df.schema).count()))
    schema = T.StructType([T.StructField("dataset", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(rows, schema)


# Used when the caller names no database: an embedded Derby database that
# lives inside this JVM only (no server, no port), handy on a laptop.
LOCAL_JDBC_URL = "jdbc:derby:memory:skyrate;create=true"
LOCAL_JDBC_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def database_settings(spark: SparkSession, url: str | None, properties: dict[str, str] | None) -> tuple[str, dict[str, str]]:
    """Address and properties of the database: as given, else from the session's settings, else the embedded one."""
    props = dict(properties or {})
    if url is None:
        url = spark.conf.get("spark.skyrate.jdbc.url", None)
        driver = spark.conf.get("spark.skyrate.jdbc.driver", None)
        if url is None:
            url, driver = LOCAL_JDBC_URL, LOCAL_JDBC_DRIVER
        if driver:
            props.setdefault("driver", driver)
    return url, props


def load_staging_database(
    spark: SparkSession,
    input_dir: str,
    url: str | None = None,
    properties: dict[str, str] | None = None,
    readers: int = 8,
) -> DataFrame:
    """Load the twelve staging tables into a database and count the rows found there.

    The schemas staging, clean and dwh are created if missing. Each table is
    replaced in one step; tables of other names stay. ``readers`` is the
    number of tasks that read a table back, each a range of its first column.
    The database is chosen as for ``write_staging_jdbc``.
    """
    url, props = database_settings(spark, url, properties)
    ensure_schemas(spark, url, props, [STAGING, CLEAN, WAREHOUSE])
    counts = []
    for name, df in staging.staging_tables(Inputs(spark, input_dir)).items():
        replace_table(df, url, STAGING, name, props)
        counts.append((name, read_staging_table(spark, df, url, name, props, readers).count()))
    return _counts(spark, counts)


def read_staging_table(spark: SparkSession, like: DataFrame, url: str, name: str, properties: dict[str, str], readers: int = 8) -> DataFrame:
    """A staging table from the database, with the types of ``like``, whose keys also decide what each task reads."""
    back = read_jdbc(spark, url, f"{STAGING}.{name}", properties, key_ranges(like, like.columns[0], readers))
    return back.select(*[back[f"`{f.name}`"].cast(f.dataType).alias(f.name) for f in like.schema.fields])


def write_staging_jdbc(
    spark: SparkSession,
    input_dir: str,
    url: str | None = None,
    table: str = "stg_review",
    properties: dict[str, str] | None = None,
    readers: int = 8,
) -> DataFrame:
    """Replace a database table with the staged reviews over JDBC and read it back in parallel, by ranges of the review id.

    The URL comes from the argument, else the session setting
    ``spark.skyrate.jdbc.url`` (with ``spark.skyrate.jdbc.driver``), else an
    embedded in-process database. Credentials belong in ``properties``.
    """
    url, props = database_settings(spark, url, properties)
    reviews = Inputs(spark, input_dir).review
    write_jdbc(reviews, url, table, props, mode="overwrite")
    back = read_jdbc(spark, url, table, props, key_ranges(reviews, "review_id", readers))
    return back.select(*[back[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS["review"].fields])


# Reference SQL (DuckDB, over views named after the raw tables): the row
# counts each job reports.
def _count_sql(pairs: list[tuple[str, str]]) -> str:
    return " UNION ALL ".join(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})" for name, sql in pairs)


LOAD_STAGING_SQL = _count_sql([(name, getattr(staging, name.upper() + "_SQL")) for name in STAGING_TABLES])
BUILD_WAREHOUSE_SQL = _count_sql(
    [(name, getattr(clean, name.upper() + "_SQL")) for name in CLEAN_TABLES]
    + [(name, getattr(star, name.upper() + "_SQL")) for name in STAR_TABLES]
)
WAREHOUSE_TABLE_COUNTS_SQL = LOAD_STAGING_SQL + " UNION ALL " + BUILD_WAREHOUSE_SQL
EXPORT_FEEDS_CSV_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, count(*) AS row_count FROM {table}"
    for name, table in [("business", "business"), ("checkin", "checkin"), ("review", "review"), ("tip", "tip"), ("user", "reviewer")]
)
