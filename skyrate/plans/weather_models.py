"""How far weather itself shifts ratings: adjusted effects, their certainty, and sentiment.

All estimates come from sums that Spark builds over the reviews. What reaches
the session is at most one row per set of weather flags, and never grows with
the number of reviews.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyrate.functions.casts import strict_timestamp_ntz
from skyrate.plans.reviews import current_reviews
from skyrate.plans.weather import TYPE_NAMES, city_day_flags
from skyrate.sources.inputs import Inputs
from skyrate.sources.tables import stored

DRAWS = 2000  # resamples behind an interval
MIN_DAYS = 10  # with and without a flag, for an interval
TYPE_SCHEMA = "weather_type string, flagged_count long, effect double, standard_error double"


def flag_bits() -> Column:
    """The ten weather flags of a day as the bits of one number."""
    return sum((F.when(F.col(name), F.lit(1 << i)).otherwise(0) for i, name in enumerate(TYPE_NAMES)), F.lit(0)).alias("flags")


def has(i: int) -> Column:
    """1 if the day had the i-th weather type, else 0."""
    return F.getbit("flags", F.lit(i)).cast("int")


def rated_days(inputs: Inputs) -> DataFrame:
    """Ratings of current reviews per business and day: business_id, city, day, flags, their number ``n``, ``total`` and ``squares``.

    Reviews meet the weather only after they are summed by business and day,
    so no text and no single review is shuffled for it.
    """
    reviews = current_reviews(inputs.review, ["business_id", "date", "stars"]).where("stars is not null")
    day = F.to_date(strict_timestamp_ntz("date")).alias("day")
    days = reviews.groupBy("business_id", day).agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total"), F.sum(F.col("stars") * F.col("stars")).alias("squares"))
    flags = city_day_flags(inputs.weather).select("city", "day", flag_bits())
    return days.join(inputs.business.select("business_id", "city"), "business_id").join(flags, ["city", "day"])


def row_space(vectors: Iterable[tuple[int, ...]]) -> list[list[Fraction]]:
    """The reduced echelon form of the vectors' span, computed with exact fractions."""
    rows: list[list[Fraction]] = []
    for vector in vectors:
        new = [Fraction(v) for v in vector]
        for row in rows:
            lead = next(i for i, v in enumerate(row) if v)
            new = [a - new[lead] * b for a, b in zip(new, row)]
        lead = next((i for i, v in enumerate(new) if v), None)
        if lead is None:
            continue
        new = [v / new[lead] for v in new]
        rows = [[a - row[lead] * b for a, b in zip(row, new)] for row in rows] + [new]
        if len(rows) == len(new):
            break
    return rows


def weather_effect_adjusted(spark: SparkSession, input_dir: str) -> DataFrame:
    """The shift in stars that goes with each weather type, the business and the other types held equal.

    Least squares with a constant per business: stars and flags are taken as
    deviations from the business's means, which leaves ten unknowns however
    many businesses there are. An effect is settled if the flag can be told
    from all others by comparing days of one business; that is decided with
    exact fractions. Effects that aren't settled are NULL.
    """
    sums = [F.sum(c).alias(c) for c in ("n", "total", "squares")]
    groups = stored(rated_days(Inputs(spark, input_dir)).groupBy("business_id", "flags").agg(*sums), "rating_groups")
    business = Window.partitionBy("business_id")  # at most one row per set of flags
    types = range(len(TYPE_NAMES))
    size = F.sum("n").over(business)
    means = {f"m{i}": F.sum(F.col("n") * has(i)).over(business) / size for i in types}
    rows = groups.withColumns({**means, "mean": F.sum("total").over(business) / size, "first": F.min("flags").over(business)})
    shift = [has(i) - F.col(f"m{i}") for i in types]
    products = [F.sum(F.col("n") * shift[i] * shift[j]).alias(f"p{i}_{j}") for i in types for j in types if i <= j]
    with_stars = [F.sum(shift[i] * (F.col("total") - F.col("n") * F.col("mean"))).alias(f"s{i}") for i in types]
    flagged = [F.coalesce(F.sum(F.col("n") * has(i)), F.lit(0)).alias(f"f{i}") for i in types]
    found = rows.agg(*products, *with_stars, *flagged, F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("flags") == F.col("first")).alias("businesses")).first()

    # Differences between days of one business span what the data can tell apart: at most 3^10 of them.
    differ = rows.where("flags <> first").select("flags", "first").distinct().select(F.expr("flags & ~first").alias("more"), F.expr("first & ~flags").alias("less")).distinct()
    space = row_space(tuple((r.more >> i & 1) - (r.less >> i & 1) for i in types) for r in differ.collect())
    leads = [next(i for i, v in enumerate(row) if v) for row in space]
    effect = np.zeros(len(TYPE_NAMES))
    inverse = np.zeros((0, 0))
    if leads:
        inverse = np.linalg.inv([[found[f"p{min(i, j)}_{max(i, j)}"] for j in leads] for i in leads])
        effect[leads] = inverse @ [found[f"s{i}"] for i in leads]
    freedom = found.n - found.businesses - len(leads)
    variance = None
    if freedom > 0:
        off = F.col("total") / F.col("n") - F.col("mean") - sum((float(effect[i]) * shift[i] for i in leads), F.lit(0.0))
        within = F.greatest(F.col("squares") - F.col("total") * F.col("total") / F.col("n"), F.lit(0.0))
        variance = rows.agg(F.sum(within + F.col("n") * off * off)).first()[0] / freedom
    out = []
    for i, name in enumerate(TYPE_NAMES):
        settled = i in leads and sum(v != 0 for v in space[leads.index(i)]) == 1
        error = float(np.sqrt(variance * inverse[leads.index(i), leads.index(i)])) if settled and variance is not None else None
        out.append((name, found[f"f{i}"], float(effect[i]) if settled else None, error))
    return spark.createDataFrame(out, TYPE_SCHEMA)


def day_weights(keys: np.ndarray, draws: int) -> np.ndarray:
    """How often each city-day is drawn in each resample: Poisson numbers with mean 1 that depend on its key alone."""
    mixed = keys.astype(np.uint64)[:, None] + np.arange(1, draws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    uniform = (mixed ^ (mixed >> np.uint64(31))) / 2.0**64
    chances = np.exp(-1) / np.cumprod([1.0, *range(1, 15)])
    return np.searchsorted(np.cumsum(chances), uniform, "right").astype(float)


def resampled_sums(days: DataFrame, draws: int) -> DataFrame:
    """For each ``draw`` the weighted sums over all (city, day, flags, n, total) rows: of n and total, overall and per weather type."""
    types = len(TYPE_NAMES)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2 * types + 2, draws))
        for batch in batches:
            key, flags, n, total = (batch.column(c).to_numpy() for c in ("key", "flags", "n", "total"))
            on = flags[:, None] >> np.arange(types) & 1
            values = np.column_stack([n, total, on * n[:, None], on * total[:, None]]).astype(float)
            for at in range(0, len(key), 256):
                sums += values[at : at + 256].T @ day_weights(key[at : at + 256], draws)
        yield pa.RecordBatch.from_arrays([pa.array(range(draws), pa.int32()), *map(pa.array, sums)], ["draw", *names])

    names = ["n", "total", *[f"n{i}" for i in range(types)], *[f"total{i}" for i in range(types)]]
    keyed = days.select(F.xxhash64("city", "day").alias("key"), "flags", "n", "total")
    parts = keyed.mapInArrow(draw, "draw int, " + ", ".join(f"{c} double" for c in names))
    return parts.groupBy("draw").agg(*[F.sum(c).alias(c) for c in names])


def weather_effect_confidence(spark: SparkSession, input_dir: str) -> DataFrame:
    """The difference in mean stars between days with and without each weather type, with a 95 % interval.

    Reviews of one city and day share their weather, so whole city-days are
    resampled. All resamples are drawn in one pass: each city-day gets one
    Poisson weight per resample, which comes close to drawing with repetition.
    """
    days = rated_days(Inputs(spark, input_dir)).groupBy("city", "day", "flags").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    days = stored(days, "city_day_ratings")

    def effects(i: int) -> Column:
        with_flag = F.try_divide(f"total{i}", f"n{i}")
        return with_flag - F.try_divide(F.col("total") - F.col(f"total{i}"), F.col("n") - F.col(f"n{i}"))

    def per_type(sums: DataFrame) -> DataFrame:
        return sums.select(F.explode(F.array(*[F.struct(F.lit(name).alias("weather_type"), effects(i).alias("effect")) for i, name in enumerate(TYPE_NAMES)])).alias("t")).select("t.*")

    once = days.agg(F.sum("n").alias("n"), F.sum("total").alias("total"), *[F.sum(F.col(c) * has(i)).alias(f"{c}{i}") for c in ("n", "total") for i in range(len(TYPE_NAMES))])
    counts = days.select(F.explode(F.array(*[F.struct(F.lit(name).alias("weather_type"), has(i).alias("on")) for i, name in enumerate(TYPE_NAMES)])).alias("t"))
    counts = counts.groupBy("t.weather_type").agg(F.sum("t.on").alias("flagged_days"), F.count(F.lit(1)).alias("days"))
    bounds = per_type(resampled_sums(days, DRAWS)).groupBy("weather_type").agg(F.percentile("effect", F.lit(0.025)).alias("low"), F.percentile("effect", F.lit(0.975)).alias("high"))
    enough = (F.col("flagged_days") >= MIN_DAYS) & (F.col("days") - F.col("flagged_days") >= MIN_DAYS)
    return per_type(once).join(counts, "weather_type", "left").join(bounds, "weather_type", "left").select(
        "weather_type", F.coalesce("flagged_days", F.lit(0)).cast("long").alias("flagged_days"), "effect",
        F.when(enough, F.col("low")).alias("effect_low"), F.when(enough, F.col("high")).alias("effect_high"),
    )


def review_sentiment_by_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """How happy reviews sound, from 0 to 1, in each weather, judged by their text.

    The score is the chance that a text comes from a review with 4 or 5 stars
    rather than 1 or 2, as a model learnt from reviews that find no weather
    sees it. Where those don't show both kinds, every text scores 0.5.
    """
    inputs = Inputs(spark, input_dir)
    reviews = inputs.review.where(F.col("text").rlike(r"\S")).select("business_id", F.to_date(strict_timestamp_ntz("date")).alias("day"), "stars", "text")
    flags = city_day_flags(inputs.weather).select("city", "day", flag_bits())
    placed = reviews.join(inputs.business.select("business_id", "city"), "business_id", "left").join(flags, ["city", "day"], "left")
    happy = F.when(F.col("stars") >= 4, 1.0).when(F.col("stars") <= 2, 0.0)
    known = placed.where("flags is null").select("text", happy.alias("label")).where("label is not null")
    scored = placed.where("flags is not null").select("flags", "stars", "text")
    if known.select("label").distinct().count() == 2:
        steps = [
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{Nd}]+", minTokenLength=1),
            HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 18, binary=True),
            LogisticRegression(maxIter=30, regParam=0.01),
        ]
        scored = Pipeline(stages=steps).fit(known).transform(scored).withColumn("sentiment", vector_to_array("probability")[1])
    else:
        scored = scored.withColumn("sentiment", F.lit(0.5))
    kinds = {"all": F.lit(True), "high": F.col("stars") >= 4, "low": F.col("stars") <= 2}
    sums = [f(F.when(kind, value)).alias(f"{name}_{what}") for name, kind in kinds.items() for f, value, what in ((F.count, F.lit(1), "n"), (F.sum, F.col("sentiment"), "sum"))]
    by_flags = scored.groupBy("flags").agg(*sums)  # at most one row per set of flags
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("weather_type"), (has(i) == 1).alias("weather_value")) for i, name in enumerate(TYPE_NAMES)]))
    by_type = by_flags.withColumn("t", values).groupBy("t.weather_type", "t.weather_value")
    totals = by_type.agg(*[F.sum(f"{name}_{what}").alias(f"{name}_{what}") for name in kinds for what in ("n", "sum")])
    mean = {name: F.try_divide(f"{name}_sum", f"{name}_n") for name in kinds}
    return totals.select(
        "weather_type", "weather_value", F.col("all_n").alias("review_count"),
        mean["all"].alias("avg_sentiment"), mean["high"].alias("avg_if_high"), mean["low"].alias("avg_if_low"),
    )
