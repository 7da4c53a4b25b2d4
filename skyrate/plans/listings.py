"""Business listings over time, and listings that stand for the same business."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyrate.sources.releases import ReleasedTables

COMPANY_FORMS = "INC|LLC|LTD|CORP|CO|GMBH|SA|SL"
NEAR_METRES = 150.0
CELL_DEGREES = 0.01  # of latitude; a cell and its neighbours hold everything near
EARTH_METRES = 6_371_000.0


def apply_delivery(store: ReleasedTables, listings: DataFrame, day: str) -> None:
    """Add the listings delivered on ``day`` (``yyyy-MM-dd``) to the history in ``store``.

    The history keeps the versions that are still valid apart from those that
    have ended. Only the valid ones are compared with a delivery: those that it
    doesn't repeat in every column end on that day, and what is new starts. A
    day that was applied before changes nothing. Deliveries come in order.
    """
    last = store.latest()
    loaded = list(last.loaded) if last else []
    if day in loaded:
        return
    if loaded and day < max(loaded):
        raise ValueError(f"the delivery of {day} comes after that of {max(loaded)}")
    listings, columns = listings.distinct(), listings.columns
    starts = listings.withColumns({"valid_from": F.lit(day).cast("date"), "valid_to": F.lit(None).cast("date")})
    if last is None:
        store.publish({"ended": [], **store.write({"valid": starts})}, [day])
        return
    valid = store.open(last.tables["valid"])

    def same(a: DataFrame, b: DataFrame):
        conditions = [a[c].eqNullSafe(b[c]) for c in columns]
        return [a["business_id"] == b["business_id"], *conditions[1:]] if columns[0] == "business_id" else conditions

    stays = valid.join(listings, same(valid, listings), "left_semi").unionByName(starts.join(valid, same(starts, valid), "left_anti"))
    ends = valid.join(listings, same(valid, listings), "left_anti").withColumn("valid_to", F.lit(day).cast("date"))
    written = store.write({"valid": stays, "ended": ends})
    store.publish({"valid": written["valid"], "ended": last.tables["ended"] + written["ended"]}, loaded + [day])


def listing_versions(store: ReleasedTables) -> DataFrame:
    """Every version of every listing with the days from which and to which it was valid."""
    tables = store.latest().tables
    return store.open(tables["valid"] + tables["ended"])


def company_name(name):
    """A name without case, punctuation, spaces and company forms such as INC at its end."""
    plain = F.trim(F.regexp_replace(F.upper(name), r"[^\p{L}\p{N}]+", " "))
    return F.regexp_replace(F.regexp_replace(plain, rf"( ({COMPANY_FORMS}))+$", ""), " ", "")


def duplicate_listings(business: DataFrame) -> DataFrame:
    """Pairs of listings with the same company name within ``NEAR_METRES`` of each other.

    Listings meet by name and map cell, so only those that can match are
    compared. Listings without a name or a place match nothing.
    """
    here = business.select("business_id", company_name(F.col("name")).alias("company"), "latitude", "longitude").where("company <> '' and latitude is not null and longitude is not null")
    # Cells get wider towards the poles, so that they stay as broad as they are high.
    row = F.floor(F.col("latitude") / CELL_DEGREES)
    here = here.withColumn("row", row)

    def column(of_row):
        return F.floor(F.col("longitude") * F.cos(F.radians(of_row * CELL_DEGREES)) / CELL_DEGREES)

    near = here.withColumn("row", F.explode(F.array(*[F.col("row") + d for d in (-1, 0, 1)])))
    near = near.withColumn("column", F.explode(F.array(*[column(F.col("row")) + d for d in (-1, 0, 1)])))
    near = near.select("company", "row", "column", F.col("business_id").alias("business_id_b"), F.radians("latitude").alias("lat_b"), F.radians("longitude").alias("lon_b"))
    here = here.withColumn("column", column(F.col("row"))).withColumns({"lat_a": F.radians("latitude"), "lon_a": F.radians("longitude")})
    pairs = here.join(near, ["company", "row", "column"]).where(F.col("business_id") < F.col("business_id_b"))
    half = F.pow(F.sin((F.col("lat_b") - F.col("lat_a")) / 2), 2) + F.cos("lat_a") * F.cos("lat_b") * F.pow(F.sin((F.col("lon_b") - F.col("lon_a")) / 2), 2)
    metres = 2 * EARTH_METRES * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    return pairs.where(metres <= NEAR_METRES).select(F.col("business_id").alias("business_id_a"), "business_id_b").distinct()
