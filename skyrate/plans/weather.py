"""Weather versus ratings, and the weather reports that support it.

The headline job relates review stars to the weather observed in the
business's city on the review day. The plan keeps the big table small before
any wide join: reviews are first reduced to one row per (business, day), then
to one row per (city, day) after a lookup of the city, and only that compact
side meets the city-day weather flags. The tenfold unpivot of weather types
happens after the join, on a frame with at most cities x days rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrate.functions.casts import flag_seen, strict_date, strict_double, strict_timestamp_ntz
from skyrate.functions.text import city_from_station, normalise_city, split_literal, station_has_city
from skyrate.plans.reference_sql import CITY_DAY_FLAGS, CURRENT_REVIEWS, FLAG_ANY, UNPIVOT_FLAGS, normalised_city as normalised_city_sql, station_city
from skyrate.plans.reviews import current_reviews
from skyrate.session import shared_dir
from skyrate.sources.inputs import WEATHER_TYPES, Inputs

TYPE_NAMES = [name for _, name in WEATHER_TYPES]


def kept_station_rows(weather: DataFrame) -> DataFrame:
    """Weather rows of stations whose name yields a city, with that city and day."""
    return weather.where(station_has_city("NAME")).select(
        F.col("STATION").alias("station_id"),
        F.col("NAME").alias("station_name"),
        city_from_station("NAME").alias("city"),
        strict_date("DATE").alias("day"),
        F.col("TMAX").try_cast("double").alias("temp_max"),
        F.col("TMIN").try_cast("double").alias("temp_min"),
        *[flag_seen(code).alias(name) for code, name in WEATHER_TYPES],
    )


def city_day_flags(weather: DataFrame) -> DataFrame:
    """One row per (city, day): each weather type true if any kept station flagged it."""
    rows = kept_station_rows(weather)
    return rows.groupBy("city", "day").agg(*[F.bool_or(n).alias(n) for n in TYPE_NAMES])


def review_days(reviews: DataFrame) -> DataFrame:
    """Reviews reduced to counts per (business_id, day): rows, rated rows, star sum.

    This partial aggregate is combined inside each task before the shuffle,
    so a business holding a third of all reviews still ships one row per day
    per task.
    """
    day = F.to_date(strict_timestamp_ntz("date"))
    return (
        reviews.select("business_id", day.alias("day"), "stars")
        .groupBy("business_id", "day")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.count("stars").alias("rated_count"),
            F.sum("stars").alias("stars_sum"),
        )
    )


def review_city_days(reviews: DataFrame, business: DataFrame, city: Column | None = None) -> DataFrame:
    """Review counts per (city, day) over reviews of known businesses.

    Unknown businesses, NULL cities and NULL days drop out. ``city`` maps the
    stored business city (for example to a normalised spelling).
    """
    city_expr = city if city is not None else F.col("city")
    cities = business.select("business_id", city_expr.alias("city"))
    per_business = review_days(reviews).where(F.col("day").isNotNull())
    return (
        per_business.join(cities, "business_id", "inner")
        .where(F.col("city").isNotNull())
        .groupBy("city", "day")
        .agg(
            F.sum("review_count").alias("review_count"),
            F.sum("rated_count").alias("rated_count"),
            F.sum("stars_sum").alias("stars_sum"),
        )
    )


def _average(stars_sum: str, rated: str) -> Column:
    return F.try_divide(F.col(stars_sum), F.col(rated).cast("double"))


def summarise_effect(place_reviews: DataFrame, flags: DataFrame, by: tuple[str, ...] = (), place: str = "city") -> DataFrame:
    """Join review counts per place and day to its weather flags and total per weather type and value.

    ``flags`` has one boolean column per weather type; ``by`` names further columns to total by.
    """
    types = [c for c in flags.columns if c not in (place, "day")]
    joined = place_reviews.join(flags, [place, "day"], "inner")
    long = joined.unpivot([*by, "review_count", "rated_count", "stars_sum"], types, "weather_type", "weather_value")
    keys = [*by, "weather_type", "weather_value"]
    totals = long.groupBy(*keys).agg(
        F.sum("review_count").alias("review_count"),
        F.sum("rated_count").alias("rated_count"),
        F.sum("stars_sum").alias("stars_sum"),
    )
    return totals.select(*keys, F.col("review_count").cast("bigint"), _average("stars_sum", "rated_count").alias("avg_stars"))


def weather_effect_by_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """The weather effect per business category (each review once per distinct category).

    Reviews are reduced to (business, day) first; the category fan-out then
    multiplies per-business-day totals, not review rows.
    """
    inputs = Inputs(spark, input_dir)
    days = review_days(inputs.review).where(F.col("day").isNotNull())
    business = inputs.business.where(F.col("city").isNotNull()).select("business_id", "city", "categories")
    cats = business.select(
        "business_id", "city", F.explode(F.array_distinct(split_literal(F.col("categories"), ", "))).alias("category")
    )
    per_cat = (
        days.join(cats, "business_id", "inner")
        .groupBy("category", "city", "day")
        .agg(F.sum("review_count").alias("review_count"), F.sum("rated_count").alias("rated_count"), F.sum("stars_sum").alias("stars_sum"))
    )
    joined = per_cat.join(city_day_flags(inputs.weather), ["city", "day"], "inner")
    long = joined.unpivot(["category", "review_count", "rated_count", "stars_sum"], TYPE_NAMES, "weather_type", "weather_value")
    totals = long.groupBy("category", "weather_type", "weather_value").agg(
        F.sum("review_count").alias("review_count"), F.sum("rated_count").alias("rated_count"), F.sum("stars_sum").alias("stars_sum")
    )
    return totals.select(
        "category", "weather_type", "weather_value", F.col("review_count").cast("bigint"),
        _average("stars_sum", "rated_count").alias("avg_stars"),
    )


def weather_review_volume(spark: SparkSession, input_dir: str) -> DataFrame:
    """Does weather change how many reviews are written? Reviews per observed city-day.

    Every observed city-day of a station city counts, including days with no
    review (as zero), so the mean is over days, not over reviews. One row
    per (weather_type, weather_value): city_days, review_count and
    reviews_per_city_day.
    """
    inputs = Inputs(spark, input_dir)
    flags = city_day_flags(inputs.weather)
    counts = review_city_days(inputs.review, inputs.business).select("city", "day", "review_count")
    days = flags.join(counts, ["city", "day"], "left").fillna(0, ["review_count"])
    long = days.unpivot(["review_count"], TYPE_NAMES, "weather_type", "weather_value")
    totals = long.groupBy("weather_type", "weather_value").agg(
        F.count(F.lit(1)).alias("city_days"), F.sum("review_count").cast("bigint").alias("review_count")
    )
    return totals.select("weather_type", "weather_value", "city_days", "review_count", (F.col("review_count") / F.col("city_days")).alias("reviews_per_city_day"))


def weather_checkin_volume(spark: SparkSession, input_dir: str) -> DataFrame:
    """Do people check in less in bad weather? Check-ins per observed city-day.

    Check-in times are counted per (business, day) inside each task, looked
    up to the business city, and spread over every observed city-day of a
    station city (days without check-ins count as zero). One row per
    (weather_type, weather_value): city_days, checkin_count and
    checkins_per_city_day.
    """
    inputs = Inputs(spark, input_dir)
    tokens = inputs.checkin.select("business_id", F.explode(split_literal(F.col("date"), ", ")).alias("t"))
    per_business = tokens.groupBy("business_id", F.to_date(strict_timestamp_ntz("t")).alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_city = (
        per_business.join(inputs.business.select("business_id", "city"), "business_id", "inner")
        .where(F.col("city").isNotNull())
        .groupBy("city", "day")
        .agg(F.sum("n").alias("checkin_count"))
    )
    days = city_day_flags(inputs.weather).join(per_city, ["city", "day"], "left").fillna(0, ["checkin_count"])
    long = days.unpivot(["checkin_count"], TYPE_NAMES, "weather_type", "weather_value")
    totals = long.groupBy("weather_type", "weather_value").agg(
        F.count(F.lit(1)).alias("city_days"), F.sum("checkin_count").cast("bigint").alias("checkin_count")
    )
    return totals.select(
        "weather_type", "weather_value", "city_days", "checkin_count",
        (F.col("checkin_count") / F.col("city_days")).alias("checkins_per_city_day"),
    )


def weather_effect_on_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """Review count and average stars per weather type and flag value (at most 20 rows)."""
    inputs = Inputs(spark, input_dir)
    return summarise_effect(review_city_days(inputs.review, inputs.business), city_day_flags(inputs.weather))


def weather_effect_by_city(spark: SparkSession, input_dir: str) -> DataFrame:
    """The weather effect broken down by business city."""
    inputs = Inputs(spark, input_dir)
    return summarise_effect(
        review_city_days(inputs.review, inputs.business), city_day_flags(inputs.weather), by=("city",)
    )


def weather_effect_current_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """The weather effect over current review versions only (copies and old edits removed)."""
    inputs = Inputs(spark, input_dir)
    station_days = inputs.weather.dropDuplicates(["STATION", "DATE"])
    return summarise_effect(
        review_city_days(current_reviews(inputs.review, ["business_id", "date", "stars"]), inputs.business), city_day_flags(station_days)
    )


def weather_effect_normalised_cities(spark: SparkSession, input_dir: str) -> DataFrame:
    """The weather effect with business cities normalised before matching station cities."""
    inputs = Inputs(spark, input_dir)
    city_reviews = review_city_days(inputs.review, inputs.business, normalise_city(F.col("city")))
    return summarise_effect(city_reviews, city_day_flags(inputs.weather))


def review_weather_enriched(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every review of a known business with its city's weather flags on the review day."""
    inputs = Inputs(spark, input_dir)
    reviews = inputs.review.select(
        "review_id", "business_id", "stars", F.to_date(strict_timestamp_ntz("date")).alias("review_date")
    )
    cities = inputs.business.select("business_id", "city")
    facts = reviews.join(cities, "business_id", "inner").where(
        F.col("city").isNotNull() & F.col("review_date").isNotNull()
    )
    flags = city_day_flags(inputs.weather).withColumnRenamed("day", "review_date")
    joined = facts.join(flags, ["city", "review_date"], "inner")
    return joined.select(
        "review_id", "business_id", "city", "review_date", F.col("stars").alias("review_star"), *TYPE_NAMES
    )


def temperature_band_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Average review stars per ten-degree band of the city's daily maximum temperature."""
    inputs = Inputs(spark, input_dir)
    station_days = kept_station_rows(inputs.weather).select("city", "station_id", "day", "temp_max").distinct()
    city_temps = (
        station_days.groupBy("city", "day")
        .agg(F.avg("temp_max").alias("temperature"))
        .where(F.col("temperature").isNotNull())
        .select("city", "day", (F.floor(F.col("temperature") / 10) * 10).cast("int").alias("band_start"))
    )
    joined = review_city_days(inputs.review, inputs.business).join(city_temps, ["city", "day"], "inner")
    totals = joined.groupBy("band_start").agg(
        F.sum("review_count").alias("review_count"),
        F.sum("rated_count").alias("rated_count"),
        F.sum("stars_sum").alias("stars_sum"),
    )
    return totals.select("band_start", "review_count", _average("stars_sum", "rated_count").alias("avg_stars"))


def reviews_without_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """Account for every review row: matched to weather, or the first reason it was not."""
    inputs = Inputs(spark, input_dir)
    day = F.to_date(strict_timestamp_ntz("date"))
    per_business = inputs.review.groupBy("business_id", day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    business = inputs.business.select("business_id", F.col("city"), F.lit(True).alias("_known"))
    rows = kept_station_rows(inputs.weather)
    station_cities = rows.select("city").distinct().withColumn("_station_city", F.lit(True))
    observed = rows.select("city", "day").distinct().withColumn("_observed", F.lit(True))
    joined = (
        per_business.join(business, "business_id", "left")
        .join(station_cities, "city", "left")
        .join(observed, ["city", "day"], "left")
    )
    reason = (
        F.when(F.col("_known").isNull(), "unknown_business")
        .when(F.col("city").isNull(), "null_city")
        .when(F.col("day").isNull(), "null_date")
        .when(F.col("_station_city").isNull(), "no_station_city")
        .when(F.col("_observed").isNull(), "no_observation")
        .otherwise("matched")
    )
    return joined.groupBy(reason.alias("reason")).agg(F.sum("n").cast("bigint").alias("review_count"))


def city_station_match_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Which business cities find a station city (exact text) and which do not."""
    inputs = Inputs(spark, input_dir)
    business_cities = inputs.business.groupBy("city").agg(F.count(F.lit(1)).alias("business_count"))
    station_cities = (
        kept_station_rows(inputs.weather).groupBy("city").agg(F.count_distinct("station_id").alias("station_count"))
    )
    joined = business_cities.join(station_cities, "city", "left")
    count = F.coalesce(F.col("station_count"), F.lit(0)).cast("bigint")
    return joined.select("city", "business_count", count.alias("station_count"), (count > 0).alias("matched"))


def city_days(weather: DataFrame) -> DataFrame:
    """One row per (city, day) of kept stations, repeated station-days counted once."""
    rows = kept_station_rows(weather).distinct()
    return rows.groupBy("city", "day").agg(
        F.count_distinct("station_id").alias("station_count"),
        F.avg("temp_max").alias("temp_max_avg"),
        F.avg("temp_min").alias("temp_min_avg"),
        *[F.bool_or(n).alias(n) for n in TYPE_NAMES],
    )


def city_daily_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per station city and day: stations reporting, mean temperatures, flags seen."""
    return city_days(Inputs(spark, input_dir).weather)


def weather_flag_monthly_frequency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per station city, month and weather type: city-days observed and days flagged."""
    days = city_days(Inputs(spark, input_dir).weather).withColumn("month", F.trunc("day", "month").cast("date"))
    long = days.unpivot(["city", "month"], TYPE_NAMES, "weather_type", "flagged")
    return long.groupBy("city", "month", "weather_type").agg(
        F.count(F.lit(1)).alias("days_observed"), F.count(F.when(F.col("flagged"), 1)).alias("days_flagged")
    )


def station_coverage_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per station: first and last day, days observed and missing, longest gap.

    The gap after each observed day comes from ``lag`` over the station's
    distinct days; a station's group is bounded by the days in the export.
    """
    from pyspark.sql import Window

    days = Inputs(spark, input_dir).weather.select(
        F.col("STATION").alias("station_id"), strict_date("DATE").alias("day")
    ).where(F.col("day").isNotNull()).distinct()
    w = Window.partitionBy("station_id").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(w)) - 1)
    per_station = gaps.groupBy("station_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("observed_days"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("bigint").alias("longest_gap_days"),
    )
    missing = (F.datediff("last_day", "first_day") + 1 - F.col("observed_days")).cast("bigint")
    return per_station.select(
        "station_id", "first_day", "last_day", "observed_days", missing.alias("missing_days"), "longest_gap_days"
    )


def station_city_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each (station, name) with its derived city, or NULL when the station is dropped."""
    weather = Inputs(spark, input_dir).weather
    day = strict_date("DATE")
    return weather.groupBy(F.col("STATION").alias("station_id"), F.col("NAME").alias("station_name")).agg(
        F.count_distinct(day).alias("observation_days"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    ).select(
        "station_id",
        "station_name",
        city_from_station("station_name").alias("city"),
        "observation_days",
        "first_day",
        "last_day",
    )


EARTH_RADIUS_KM = 6371.0088


def _unit_vector(lat: Column, lon: Column) -> list[Column]:
    phi, lam = F.radians(lat), F.radians(lon)
    return [F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)]


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    a = F.pow(F.sin((p2 - p1) / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(a))


def nearest_station(businesses: DataFrame, stations: DataFrame, cell_sizes=(0.01, 0.04, 0.16, 0.64, 2.0)) -> DataFrame:
    """Nearest station per business by great-circle distance, without a cross join.

    Points are placed on the unit sphere and bucketed into cubes of side
    ``s``. A business is compared only with stations in the 27 cubes around
    its own; any station outside them is at least ``s`` away in chord
    length, so a best match closer than that is certainly the nearest.
    Businesses not yet certain move on to the next, larger cube size; at
    side 2 the 27 cubes cover the whole sphere, so every business is
    resolved. Each level is an equi-join on the cube id, and each level's
    answers are checkpointed so later levels do not recompute earlier ones.
    """
    b = businesses.select(
        "business_id", "lat", "lon", *[v.alias(f"b{i}") for i, v in enumerate(_unit_vector(F.col("lat"), F.col("lon")))]
    )
    st = stations.select(
        "station_id",
        F.col("lat").alias("s_lat"),
        F.col("lon").alias("s_lon"),
        *[v.alias(f"s{i}") for i, v in enumerate(_unit_vector(F.col("lat"), F.col("lon")))],
    )
    offsets = F.array(*[F.array(F.lit(i), F.lit(j), F.lit(k)) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])
    results = []
    pending = b
    for size in cell_sizes:
        final = size >= 2.0
        cells = [F.floor(F.col(f"b{i}") / size).cast("long") for i in range(3)]
        probes = pending.select(
            "business_id", "lat", "lon", F.explode(offsets).alias("o"), *[c.alias(f"c{i}") for i, c in enumerate(cells)]
        ).select("business_id", "lat", "lon", *[(F.col(f"c{i}") + F.col("o")[i]).alias(f"k{i}") for i in range(3)])
        keyed = st.select("*", *[F.floor(F.col(f"s{i}") / size).cast("long").alias(f"k{i}") for i in range(3)])
        cand = probes.join(keyed, ["k0", "k1", "k2"], "inner").select(
            "business_id", "station_id", haversine_km(F.col("lat"), F.col("lon"), F.col("s_lat"), F.col("s_lon")).alias("d")
        )
        bound_km = 2 * EARTH_RADIUS_KM * math.asin(min(size / 2, 1.0))
        best = (
            cand.groupBy("business_id")
            .agg(F.min(F.struct("d", "station_id")).alias("m"))
            .select("business_id", F.col("m.station_id").alias("station_id"), F.col("m.d").alias("distance_km"))
        )
        sure = (best if final else best.where(F.col("distance_km") < bound_km)).checkpoint(eager=True)
        results.append(sure)
        if final:
            break
        pending = pending.join(sure.select("business_id"), "business_id", "left_anti").checkpoint(eager=True)
        if pending.isEmpty():
            break
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def nearest_station_per_business(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each business matched to its nearest weather station by haversine distance."""
    shared_dir(spark)
    inputs = Inputs(spark, input_dir)
    raw = inputs.weather.select(
        F.col("STATION").alias("station_id"),
        "DATE",
        "LATITUDE",
        F.col("LATITUDE").try_cast("double").alias("lat"),
        F.col("LONGITUDE").try_cast("double").alias("lon"),
    ).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    # A station that moved keeps the coordinates of its earliest row.
    first = raw.groupBy("station_id").agg(F.min(F.struct("DATE", "LATITUDE", "lat", "lon")).alias("f"))
    stations = first.select("station_id", F.col("f.lat").alias("lat"), F.col("f.lon").alias("lon"))
    businesses = inputs.business.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "business_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    )
    return nearest_station(businesses, stations)


# Reference SQL (DuckDB, over views named after the raw tables).
def station_weather_effect_by_distance(spark: SparkSession, input_dir: str) -> DataFrame:
    """The weather effect with the weather of the nearest station, whatever its name, apart by its distance.

    No review is lost to city names this way; near matches show how far the
    effect can be trusted, distant ones how quickly it fades.
    """
    inputs = Inputs(spark, input_dir)
    distance = F.col("distance_km")
    band = F.when(distance >= 100, 100).when(distance >= 50, 50).when(distance >= 25, 25).otherwise(0)
    nearest = nearest_station_per_business(spark, input_dir).select("business_id", "station_id", band.alias("distance_from_km"))
    totals = [F.sum(c).alias(c) for c in ("review_count", "rated_count", "stars_sum")]
    station_reviews = review_days(inputs.review).join(nearest, "business_id").groupBy("station_id", "distance_from_km", "day").agg(*totals)
    seen = [F.bool_or(flag_seen(code)).alias(name) for code, name in WEATHER_TYPES]
    flags = inputs.weather.groupBy(F.col("STATION").alias("station_id"), strict_date("DATE").alias("day")).agg(*seen)
    return summarise_effect(station_reviews, flags, by=("distance_from_km",), place="station_id")


def rain_snow_effect_on_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """Review count and average stars on days with and without measured precipitation and snowfall in the city.

    A city-day without any measurement counts for neither.
    """
    inputs = Inputs(spark, input_dir)
    gauges = inputs.precipitation.where(station_has_city("NAME"))
    measured = [F.bool_or(strict_double(c) > 0).alias(name) for c, name in (("PRCP", "precipitation"), ("SNOW", "snow"))]
    flags = gauges.groupBy(city_from_station("NAME").alias("city"), strict_date("DATE").alias("day")).agg(*measured)
    effect = summarise_effect(review_city_days(inputs.review, inputs.business), flags)
    return effect.where(F.col("weather_value").isNotNull())


def _effect_sql(review_source: str, city_expr: str = "b.city", by_city: bool = False, weather_source: str = "weather") -> str:
    keys = ("city, " if by_city else "") + "weather_type, weather_value"
    flags = CITY_DAY_FLAGS.replace("FROM weather", f"FROM {weather_source}")
    return f"""
WITH {flags},
r AS (SELECT r.stars, {city_expr} AS city, CAST(CAST(r.date AS TIMESTAMP) AS DATE) AS day
      FROM {review_source} r JOIN business b ON r.business_id = b.business_id
      WHERE b.city IS NOT NULL AND r.date IS NOT NULL),
rc AS (SELECT city, day, count(*) AS review_count, count(stars) AS rated_count, sum(stars) AS stars_sum FROM r GROUP BY 1, 2),
joined AS (SELECT rc.*, {', '.join('f.' + n for n in TYPE_NAMES)} FROM rc JOIN city_day_flags f ON rc.city = f.city AND rc.day = f.day),
long AS ({UNPIVOT_FLAGS})
SELECT {keys}, CAST(sum(review_count) AS BIGINT) AS review_count, sum(stars_sum) / nullif(sum(rated_count), 0) AS avg_stars
FROM long GROUP BY {keys}"""


WEATHER_EFFECT_ON_REVIEWS_SQL = _effect_sql("review")
WEATHER_EFFECT_BY_CITY_SQL = _effect_sql("review", by_city=True)
WEATHER_EFFECT_NORMALISED_CITIES_SQL = _effect_sql("review", city_expr=normalised_city_sql("b.city"))
WEATHER_EFFECT_CURRENT_REVIEWS_SQL = _effect_sql("current_reviews", weather_source="weather").replace(
    "WITH ", "WITH " + CURRENT_REVIEWS + ",", 1
)

REVIEW_WEATHER_ENRICHED_SQL = f"""
WITH {CITY_DAY_FLAGS}
SELECT r.review_id, r.business_id, b.city, CAST(CAST(r.date AS TIMESTAMP) AS DATE) AS review_date, r.stars AS review_star,
       {', '.join('f.' + n for n in TYPE_NAMES)}
FROM review r JOIN business b ON r.business_id = b.business_id
JOIN city_day_flags f ON f.city = b.city AND f.day = CAST(CAST(r.date AS TIMESTAMP) AS DATE)"""

_KEPT = f"""
kept AS (SELECT STATION AS station_id, {station_city('NAME')} AS city, CAST(DATE AS DATE) AS day,
                try_cast(TMAX AS DOUBLE) AS temp_max, try_cast(TMIN AS DOUBLE) AS temp_min,
                {', '.join(f"coalesce(trim({c}) = '1', false) AS {n}" for c, n in WEATHER_TYPES)}
         FROM weather WHERE regexp_matches(NAME, '(?s)^(.+)INTERNATIONAL'))"""

TEMPERATURE_BAND_RATINGS_SQL = f"""
WITH {_KEPT.strip()},
sd AS (SELECT DISTINCT city, station_id, day, temp_max FROM kept),
ct AS (SELECT city, day, avg(temp_max) AS t FROM sd GROUP BY 1, 2 HAVING avg(temp_max) IS NOT NULL),
r AS (SELECT r.stars, b.city, CAST(CAST(r.date AS TIMESTAMP) AS DATE) AS day
      FROM review r JOIN business b ON r.business_id = b.business_id WHERE b.city IS NOT NULL AND r.date IS NOT NULL)
SELECT CAST(floor(ct.t / 10) * 10 AS INTEGER) AS band_start, count(*) AS review_count, avg(r.stars) AS avg_stars
FROM r JOIN ct ON r.city = ct.city AND r.day = ct.day GROUP BY 1"""

REVIEWS_WITHOUT_WEATHER_SQL = f"""
WITH {_KEPT.strip()},
sc AS (SELECT DISTINCT city FROM kept),
obs AS (SELECT DISTINCT city, day FROM kept),
r AS (SELECT r.business_id, b.business_id AS known, b.city, CAST(CAST(r.date AS TIMESTAMP) AS DATE) AS day
      FROM review r LEFT JOIN business b ON r.business_id = b.business_id)
SELECT CASE WHEN known IS NULL THEN 'unknown_business' WHEN r.city IS NULL THEN 'null_city' WHEN r.day IS NULL THEN 'null_date'
            WHEN NOT EXISTS (SELECT 1 FROM sc WHERE sc.city = r.city) THEN 'no_station_city'
            WHEN NOT EXISTS (SELECT 1 FROM obs WHERE obs.city = r.city AND obs.day = r.day) THEN 'no_observation'
            ELSE 'matched' END AS reason,
       count(*) AS review_count
FROM r GROUP BY 1"""

CITY_STATION_MATCH_REPORT_SQL = f"""
WITH {_KEPT.strip()},
sc AS (SELECT city, count(DISTINCT station_id) AS n FROM kept GROUP BY 1),
bc AS (SELECT city, count(*) AS business_count FROM business GROUP BY 1)
SELECT bc.city, bc.business_count, CAST(coalesce(sc.n, 0) AS BIGINT) AS station_count, coalesce(sc.n, 0) > 0 AS matched
FROM bc LEFT JOIN sc ON bc.city = sc.city"""

CITY_DAILY_WEATHER_SQL = f"""
WITH {_KEPT.strip()},
d AS (SELECT DISTINCT * FROM kept)
SELECT city, day, count(DISTINCT station_id) AS station_count, avg(temp_max) AS temp_max_avg, avg(temp_min) AS temp_min_avg,
       {', '.join(f'bool_or({n}) AS {n}' for n in TYPE_NAMES)}
FROM d GROUP BY 1, 2"""

WEATHER_FLAG_MONTHLY_FREQUENCY_SQL = f"""
WITH days AS ({CITY_DAILY_WEATHER_SQL}),
long AS ({' UNION ALL '.join(f"SELECT city, CAST(date_trunc('month', day) AS DATE) AS month, '{n}' AS weather_type, {n} AS f FROM days" for n in TYPE_NAMES)})
SELECT city, month, weather_type, count(*) AS days_observed, count(*) FILTER (WHERE f) AS days_flagged FROM long GROUP BY 1, 2, 3"""

STATION_COVERAGE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT STATION AS station_id, CAST(DATE AS DATE) AS day FROM weather),
g AS (SELECT station_id, day, datediff('day', lag(day) OVER (PARTITION BY station_id ORDER BY day), day) - 1 AS gap FROM d)
SELECT station_id, min(day) AS first_day, max(day) AS last_day, count(*) AS observed_days,
       CAST(datediff('day', min(day), max(day)) + 1 - count(*) AS BIGINT) AS missing_days,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap_days
FROM g GROUP BY 1"""

STATION_CITY_CATALOG_SQL = f"""
SELECT STATION AS station_id, NAME AS station_name, {station_city('NAME')} AS city,
       count(DISTINCT DATE) AS observation_days, min(CAST(DATE AS DATE)) AS first_day, max(CAST(DATE AS DATE)) AS last_day
FROM weather GROUP BY STATION, NAME"""

NEAREST_STATION_PER_BUSINESS_SQL = f"""
WITH w AS (SELECT STATION AS station_id, DATE, LATITUDE, try_cast(LATITUDE AS DOUBLE) AS lat, try_cast(LONGITUDE AS DOUBLE) AS lon FROM weather),
s AS (SELECT station_id, arg_min(lat, (DATE, LATITUDE)) AS lat, arg_min(lon, (DATE, LATITUDE)) AS lon
      FROM w WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1),
b AS (SELECT business_id, latitude AS lat, longitude AS lon FROM business WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (SELECT b.business_id, s.station_id,
             2 * {EARTH_RADIUS_KM} * asin(sqrt(pow(sin(radians(s.lat - b.lat) / 2), 2)
               + cos(radians(b.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - b.lon) / 2), 2))) AS distance_km
      FROM b, s)
SELECT business_id, arg_min(station_id, (distance_km, station_id)) AS station_id, min(distance_km) AS distance_km
FROM d GROUP BY 1"""

WEATHER_EFFECT_BY_CATEGORY_SQL = f"""
WITH {CITY_DAY_FLAGS},
cats AS (SELECT DISTINCT business_id, city, unnest(string_split(categories, ', ')) AS category FROM business WHERE city IS NOT NULL),
r AS (SELECT r.stars, c.category, c.city, CAST(CAST(r.date AS TIMESTAMP) AS DATE) AS day
      FROM review r JOIN cats c ON r.business_id = c.business_id WHERE r.date IS NOT NULL),
rc AS (SELECT category, city, day, count(*) AS review_count, count(stars) AS rated_count, sum(stars) AS stars_sum FROM r GROUP BY 1, 2, 3),
joined AS (SELECT rc.*, {', '.join('f.' + n for n in TYPE_NAMES)} FROM rc JOIN city_day_flags f ON rc.city = f.city AND rc.day = f.day),
long AS ({UNPIVOT_FLAGS.replace('SELECT city,', 'SELECT category,')})
SELECT category, weather_type, weather_value, CAST(sum(review_count) AS BIGINT) AS review_count, sum(stars_sum) / nullif(sum(rated_count), 0) AS avg_stars
FROM long GROUP BY 1, 2, 3"""

WEATHER_REVIEW_VOLUME_SQL = f"""
WITH {CITY_DAY_FLAGS},
rc AS (SELECT b.city, CAST(CAST(r.date AS TIMESTAMP) AS DATE) AS day, count(*) AS n
       FROM review r JOIN business b ON r.business_id = b.business_id WHERE b.city IS NOT NULL AND r.date IS NOT NULL GROUP BY 1, 2),
d AS (SELECT f.*, coalesce(rc.n, 0) AS review_count FROM city_day_flags f LEFT JOIN rc ON rc.city = f.city AND rc.day = f.day),
long AS ({' UNION ALL '.join(f"SELECT '{n}' AS weather_type, {n} AS weather_value, review_count FROM d" for n in TYPE_NAMES)})
SELECT weather_type, weather_value, count(*) AS city_days, CAST(sum(review_count) AS BIGINT) AS review_count,
       sum(review_count) / count(*) AS reviews_per_city_day
FROM long GROUP BY 1, 2"""

WEATHER_CHECKIN_VOLUME_SQL = f"""
WITH {CITY_DAY_FLAGS},
t AS (SELECT business_id, CAST(CAST(unnest(string_split(date, ', ')) AS TIMESTAMP) AS DATE) AS day FROM checkin),
cc AS (SELECT b.city, t.day, count(*) AS n FROM t JOIN business b ON b.business_id = t.business_id WHERE b.city IS NOT NULL GROUP BY 1, 2),
d AS (SELECT f.*, coalesce(cc.n, 0) AS checkin_count FROM city_day_flags f LEFT JOIN cc ON cc.city = f.city AND cc.day = f.day),
long AS ({' UNION ALL '.join(f"SELECT '{n}' AS weather_type, {n} AS weather_value, checkin_count FROM d" for n in TYPE_NAMES)})
SELECT weather_type, weather_value, count(*) AS city_days, CAST(sum(checkin_count) AS BIGINT) AS checkin_count,
       sum(checkin_count) / count(*) AS checkins_per_city_day
FROM long GROUP BY 1, 2"""

STATION_WEATHER_EFFECT_BY_DISTANCE_SQL = f"""
WITH nearest AS ({NEAREST_STATION_PER_BUSINESS_SQL}),
flags AS (SELECT STATION AS station_id, CAST(DATE AS DATE) AS day, {FLAG_ANY} FROM weather GROUP BY 1, 2),
joined AS (
  SELECT CASE WHEN distance_km >= 100 THEN 100 WHEN distance_km >= 50 THEN 50 WHEN distance_km >= 25 THEN 25 ELSE 0 END AS distance_from_km,
         r.stars, {", ".join(TYPE_NAMES)}
  FROM review r JOIN nearest USING (business_id) JOIN flags ON flags.station_id = nearest.station_id AND day = CAST(CAST(r.date AS TIMESTAMP) AS DATE)),
long AS (UNPIVOT joined ON {", ".join(TYPE_NAMES)} INTO NAME weather_type VALUE weather_value)
SELECT distance_from_km, weather_type, weather_value, count(*) AS review_count, avg(stars) AS avg_stars FROM long GROUP BY 1, 2, 3"""

RAIN_SNOW_EFFECT_ON_REVIEWS_SQL = f"""
WITH flags AS (
  SELECT {station_city('NAME')} AS city, CAST(DATE AS DATE) AS day,
         bool_or(CAST(PRCP AS DOUBLE) > 0) AS precipitation, bool_or(CAST(SNOW AS DOUBLE) > 0) AS snow
  FROM precipitation WHERE regexp_matches(NAME, '(?s)^(.+)INTERNATIONAL') GROUP BY 1, 2),
joined AS (
  SELECT r.stars, precipitation, snow
  FROM review r JOIN business b USING (business_id) JOIN flags ON flags.city = b.city AND day = CAST(CAST(r.date AS TIMESTAMP) AS DATE)),
long AS (UNPIVOT joined ON precipitation, snow INTO NAME weather_type VALUE weather_value)
SELECT weather_type, weather_value, count(*) AS review_count, avg(stars) AS avg_stars FROM long GROUP BY 1, 2"""
