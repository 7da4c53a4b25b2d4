"""After an erasure every table is as if the inputs had never named the users."""

import os
from pathlib import Path

from pyspark.sql import functions as F

from skyrate.plans import warehouse
from skyrate.plans.erasure import erase_users
from skyrate.session import shared_dir
from skyrate.sources.inputs import SCHEMAS, Inputs
from skyrate.sources.tables import read_table

LAYERS = {"staging": warehouse.STAGING_TABLES, "clean": warehouse.CLEAN_TABLES, "dwh": warehouse.STAR_TABLES}


def test_erased_users_leave_no_trace(spark, odd, tmp_path):
    inputs = Inputs(spark, odd)
    gone = {r.user_id for r in inputs.reviewer.where(F.md5("user_id").rlike("^[0-3]")).collect()} | {"nobody"}
    requests = spark.createDataFrame([(u,) for u in gone], "user_id string")
    never = tmp_path / "never"

    def friends_left(text):
        if text is None:
            return None
        ids = text.split(", ")
        return ", ".join(i for i in ids if i not in gone) or "None" if gone & set(ids) else text

    for name, schema in SCHEMAS.items():  # the inputs without the users, by plain Python
        rows = [r.asDict() for r in getattr(inputs, name).collect() if r.asDict().get("user_id") not in gone]
        for r in rows:
            if name == "reviewer":
                r["friends"] = friends_left(r["friends"])
        spark.createDataFrame(rows, schema).write.parquet(str(never / f"{name}.parquet"))
    want, root = str(tmp_path / "want"), str(tmp_path / "wh")
    warehouse.rerun_warehouse(spark, str(never), want)
    before = {r.table_name: r.row_count for r in warehouse.rerun_warehouse(spark, odd, root).collect()}
    report = {r.table_name: r for r in erase_users(spark, root, requests).collect()}
    assert len(report) == 28 and report["stg_review"].removed_count > 0 and report["stg_weather"].removed_count == 0
    for layer, names in LAYERS.items():
        for name in names:
            a, b = read_table(spark, root, layer, name), read_table(spark, want, layer, name)
            assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name
            assert report[name].row_count == a.count() == before[name] - report[name].removed_count
            for folder, _, files in os.walk(f"{root}/{layer}/{name}"):
                assert "_temporary" not in folder
    assert all(r.removed_count == 0 for r in erase_users(spark, root, requests).collect())


def test_a_stopped_erasure_can_be_run_again(spark, odd, tmp_path):
    root = str(tmp_path / "wh")
    warehouse.rerun_warehouse(spark, odd, root)
    requests = Inputs(spark, odd).reviewer.select("user_id").where(F.md5("user_id").startswith("0"))
    copies = Path(shared_dir(spark).removeprefix("file:")) / "skyrate" / "without_users"
    before = len(list(copies.glob("*")))
    want = {r.table_name: r.row_count for r in erase_users(spark, root, requests).collect()}
    assert len(list(copies.glob("*"))) == before + 2  # tables that are built from others are written once
    for name in ("staging/stg_user_friends", "clean/clean_review", "dwh/fact_reviews"):  # as a run leaves them that stops before their files are in place
        for file in (tmp_path / "wh" / name).glob("*"):
            file.unlink()
        for file in (tmp_path / "wh" / name).glob(".*"):
            file.unlink()
    again = erase_users(spark, root, requests).collect()
    assert {r.table_name: r.row_count for r in again} == want and not any(r.removed_count for r in again)
