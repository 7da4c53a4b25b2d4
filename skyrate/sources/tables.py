"""Layered parquet tables: staging, clean and warehouse layers under one root.

A table lives at ``<root>/<layer>/<name>`` and is registered in the session
catalog as the external table ``<layer>.<name>``. Writes replace the table
whole (Spark's overwrite), so a rerun never appends and leftover folders
of a stopped run are simply replaced. Registration uses the explicit
location, so a new session with an empty catalog re-attaches existing
folders instead of failing on them.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrate.session import run_folder

OWNER = "skyrate.table"  # property of the catalog entries that this library may replace
COMPRESSION = "zstd"  # texts take a good part less room than with Spark's default
WRITERS = 4  # tasks that share the rows of a group when it is written


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def ensure_layer(spark: SparkSession, layer: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")


def register_table(spark: SparkSession, root: str, layer: str, name: str) -> None:
    """(Re)attach the folder of a table to the catalog as an external table; its files are left alone."""
    ensure_layer(spark, layer)
    release_name(spark, layer, name)
    mark = f"TBLPROPERTIES ('{OWNER}' = 'true')"
    location = table_path(root, layer, name).replace("'", "\\'")
    spark.sql(f"CREATE TABLE `{layer}`.`{name}` USING parquet {mark} LOCATION '{location}'")


def release_name(spark: SparkSession, layer: str, name: str) -> None:
    """Take a table's name out of the catalog if this library put it there; a table of anybody else's makes this fail."""
    if not spark.catalog.tableExists(f"{layer}.{name}"):
        return
    if spark.catalog.getTable(f"{layer}.{name}").tableType != "EXTERNAL":
        raise ValueError(f"{layer}.{name} is a managed table; drop or rename it first")
    if OWNER not in {r.key for r in spark.sql(f"SHOW TBLPROPERTIES `{layer}`.`{name}`").collect()}:
        raise ValueError(f"{layer}.{name} is an external table of somebody else; drop or rename it first")
    spark.sql(f"DROP TABLE `{layer}`.`{name}`")


def write_grouped(df: DataFrame, root: str, layer: str, name: str, key: str, groups: int) -> DataFrame:
    """Replace ``<layer>.<name>`` with ``df``, stored in ``groups`` groups of keys, and open it.

    Joins and aggregates on ``key`` between tables with the same number of
    groups read the groups as they lie. The rows of a group are written by a
    few tasks, not one, so that a key with very many rows holds nobody up.
    """
    spark = df.sparkSession
    ensure_layer(spark, layer)
    release_name(spark, layer, name)
    share = F.pmod(F.monotonically_increasing_id(), F.lit(WRITERS))
    rows = df.withColumn("_share", share).repartition(key_group(key, groups), "_share").drop("_share")
    path = f"{table_path(root, layer, name)}/{uuid4().hex}"  # new each time: a folder that readers may have open is never emptied
    rows.write.format("parquet").bucketBy(groups, key).sortBy(key).option("path", path).saveAsTable(f"{layer}.{name}")
    spark.sql(f"ALTER TABLE `{layer}`.`{name}` SET TBLPROPERTIES ('{OWNER}' = 'true')")
    return spark.table(f"{layer}.{name}")


def key_group(key: str, groups: int) -> Column:
    """The number of the group that ``write_grouped`` stores a key in."""
    return F.pmod(F.hash(key), F.lit(groups))


def write_table(df: DataFrame, root: str, layer: str, name: str, partition_by: list[str] | None = None) -> int:
    """Replace ``<layer>.<name>`` with ``df`` and return the rows stored."""
    spark = df.sparkSession
    path = table_path(root, layer, name)
    writer = df.write.mode("overwrite").format("parquet").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    register_table(spark, root, layer, name)
    return spark.read.parquet(path).count()


def read_table(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, layer, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back, for results that are used more than once."""
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def validate(df: DataFrame) -> None:
    """Evaluate every typed (non-text) column of ``df`` without writing anything.

    Strict casts raise inside these columns, so running this first makes a
    bad value fail the job before any stored table is replaced. Only the
    typed columns are computed, so text columns are pruned from the scan.
    """
    typed = [f.name for f in df.schema.fields if f.dataType.typeName() != "string"]
    target = df.select(*[f"`{c}`" for c in typed]) if typed else df.select()
    target.write.format("noop").mode("overwrite").save()


def write_tables(frames: dict[str, DataFrame], root: str, layer: str, parallel: int = 4) -> list[tuple[str, int]]:
    """Replace several independent tables of one layer, submitting up to ``parallel`` jobs at once.

    Tables of one layer do not read each other, so their jobs can share the
    cluster: small tables no longer leave executors idle while one writes.
    Results come back in the order of ``frames``.
    """
    from concurrent.futures import ThreadPoolExecutor

    names = list(frames)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        counts = list(pool.map(lambda n: write_table(frames[n], root, layer, n), names))
    return list(zip(names, counts))


def validate_all(frames: list[DataFrame], parallel: int = 4) -> None:
    """Run ``validate`` over several frames concurrently; any bad value raises."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(validate, frames))
