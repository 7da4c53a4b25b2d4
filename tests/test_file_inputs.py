"""JSON Lines and CSV inputs decide by their own fields; nothing is lost or silently missing."""

import json
import os

import pytest
from fixture_data import write_fixture

from skyrate.plans import warehouse
from skyrate.sources.inputs import SCHEMAS, Inputs, has_broken_lines
from skyrate.sources.tables import read_table

FORMATS = {name: "json" for name in SCHEMAS} | {"weather": "csv"}


def write_files(spark, folder, change=lambda name, row: row):
    """The made-up fixture as one JSON Lines or CSV file per feed."""
    source = write_fixture(spark)
    for name in SCHEMAS:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "weather":
            df.coalesce(1).write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{folder}/{name}.csv")
            continue
        os.makedirs(f"{folder}/{name}.json")
        with open(f"{folder}/{name}.json/part.json", "w") as out:
            for line in df.toJSON().collect():
                out.write(json.dumps(change(name, json.loads(line))) + "\n")
    return source


def test_fields_of_the_files_decide(spark, tmp_path):
    def change(name, row):
        if name == "business" and row["business_id"] == "b3":
            row["attributes"]["PetsWelcome"] = "True"
            row["phone"] = "555"
        return row

    source = write_files(spark, str(tmp_path / "in"), change)
    counts = dict(warehouse.load_staging_into(spark, str(tmp_path / "in"), str(tmp_path / "wh"), FORMATS))
    stored = {name: read_table(spark, str(tmp_path / "wh"), "staging", name) for name in warehouse.STAGING_TABLES}
    assert counts["stg_business_attributes"] == 3 * 5 and counts["stg_business_hours"] == 3 * 3
    assert {"attributes_PetsWelcome", "phone"} < set(stored["stg_business"].columns)
    pets = {(r.business_id, r.value) for r in stored["stg_business_attributes"].where("name = 'PetsWelcome'").collect()}
    assert pets == {("b1", None), ("b2", None), ("b3", "True")}
    for table, feed in (("stg_review", "review"), ("stg_tip", "tip"), ("stg_user", "reviewer"), ("stg_weather", "weather")):
        want = getattr(Inputs(spark, source), feed)
        got = stored[table].select(*want.columns)
        assert got.schema == want.schema and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty(), table


def test_a_missing_column_stops_the_load_before_any_write(spark, tmp_path):
    write_files(spark, str(tmp_path / "in"), lambda name, row: {k: v for k, v in row.items() if (name, k) != ("review", "stars")})
    with pytest.raises(ValueError, match="no column stars"):
        warehouse.load_staging_into(spark, str(tmp_path / "in"), str(tmp_path / "wh"), FORMATS)
    assert not os.path.exists(tmp_path / "wh")


def test_businesses_without_nested_fields_give_empty_tables(spark, tmp_path):
    write_files(spark, str(tmp_path / "in"), lambda name, row: {k: v for k, v in row.items() if k not in ("attributes", "hours")})
    counts = dict(warehouse.load_staging_into(spark, str(tmp_path / "in"), str(tmp_path / "wh"), FORMATS))
    assert counts["stg_business_attributes"] == counts["stg_business_hours"] == 0 and counts["stg_business"] == 3


@pytest.mark.parametrize("name", ['A "quoted", name', "two\nlines", " edges "])
def test_csv_text_survives(spark, tmp_path, name):
    row = ("S1", name, *["1"] * 3, "2019-01-01", *[None] * 13)
    spark.createDataFrame([row], SCHEMAS["weather"]).write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(str(tmp_path / "weather.csv"))
    assert has_broken_lines(spark, str(tmp_path / "weather.csv")) == ("\n" in name)
    assert [tuple(r) for r in Inputs(spark, str(tmp_path), "csv").weather.collect()] == [row]
