"""The raw inputs: parquet tables with declared schemas, JSON Lines and CSV by the fields they hold.

For parquet, declared schemas make a read cheap and stable and let the reader
prune columns and push filters into the scan. Files of JSON or CSV decide for
themselves which fields there are: a pass over the whole file finds them, so
that none is lost, and a file without a column that is needed is refused.
Declared types hold for the columns that have one; all others are text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()

ATTRIBUTE_FIELDS = [
    "AgesAllowed",
    "Alcohol",
    "BusinessAcceptsCreditCards",
    "BusinessParking",
    "GoodForKids",
    "NoiseLevel",
    "RestaurantsPriceRange2",
    "WiFi",
    "OutdoorSeating",
    "RestaurantsAttire",
]
HOURS_FIELDS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Weather flag columns of the export and the weather type each one records.
WEATHER_TYPES = [
    ("WT01", "fog"),
    ("WT02", "heavy_fog"),
    ("WT03", "thunder"),
    ("WT04", "soft_hail"),
    ("WT05", "hail"),
    ("WT06", "rime"),
    ("WT07", "dust"),
    ("WT08", "haze"),
    ("WT09", "blowing_snow"),
    ("WT10", "tornado"),
]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BUSINESS_SCHEMA = _schema(
    ("business_id", S),
    ("name", S),
    ("address", S),
    ("city", S),
    ("state", S),
    ("postal_code", S),
    ("latitude", D),
    ("longitude", D),
    ("stars", D),
    ("review_count", L),
    ("is_open", L),
    ("categories", S),
    ("attributes", _schema(*[(f, S) for f in ATTRIBUTE_FIELDS])),
    ("hours", _schema(*[(f, S) for f in HOURS_FIELDS])),
)
REVIEWER_SCHEMA = _schema(
    ("user_id", S),
    ("member_since", S),
    ("name", S),
    ("average_stars", D),
    ("review_count", L),
    ("useful", L),
    ("funny", L),
    ("cool", L),
    ("fans", L),
    ("friends", S),
    ("elite", S),
)
REVIEW_SCHEMA = _schema(
    ("review_id", S),
    ("user_id", S),
    ("business_id", S),
    ("date", S),
    ("stars", D),
    ("text", S),
    ("useful", L),
    ("funny", L),
    ("cool", L),
)
TIP_SCHEMA = _schema(("user_id", S), ("business_id", S), ("date", S), ("compliment_count", L), ("text", S))
CHECKIN_SCHEMA = _schema(("business_id", S), ("date", S))
WEATHER_SCHEMA = _schema(
    *[(c, S) for c in ["STATION", "NAME", "LATITUDE", "LONGITUDE", "ELEVATION", "DATE", "TMAX", "TMIN", "TAVG"]],
    *[(code, S) for code, _ in WEATHER_TYPES],
)
PRECIPITATION_SCHEMA = _schema(*[(c, S) for c in ["STATION", "NAME", "DATE", "PRCP", "SNOW"]])

# Observations that a station may never make. JSON leaves out NULL fields, so a file can lack them altogether.
SPARSE_COLUMNS = frozenset(["TMAX", "TMIN", "TAVG", "PRCP", "SNOW", *[code for code, _ in WEATHER_TYPES]])

# The feeds that the staging tables are loaded from.
SCHEMAS = {
    "business": BUSINESS_SCHEMA,
    "reviewer": REVIEWER_SCHEMA,
    "review": REVIEW_SCHEMA,
    "tip": TIP_SCHEMA,
    "checkin": CHECKIN_SCHEMA,
    "weather": WEATHER_SCHEMA,
}


def read_input(spark: SparkSession, input_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw input ``<input_dir>/<name>.<fmt>``.

    ``fmt`` is ``parquet`` (the default), ``json`` (JSON Lines) or ``csv``
    (comma-separated with a header line; an empty field is NULL).
    """
    schema = PRECIPITATION_SCHEMA if name == "precipitation" else SCHEMAS[name]
    path = f"{input_dir.rstrip('/')}/{name}.{fmt}"
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "json":
        strict = spark.read.option("mode", "FAILFAST")
        found = strict.option("primitivesAsString", True).json(path).schema
        return strict.schema(merged_schema(schema, found, path, SPARSE_COLUMNS)).json(path)
    if fmt == "csv":
        reader = spark.read.option("header", True).option("quote", '"').option("escape", '"')
        raw = reader.option("multiLine", has_broken_lines(spark, path)).csv(path)
        fields = merged_schema(schema, raw.schema, path).fields
        return raw.select(*[raw[f"`{f.name}`"].cast(f.dataType).alias(f.name) for f in fields])
    raise ValueError(f"unknown input format {fmt!r}")


def merged_schema(declared: T.StructType, found: T.StructType, path: str, sparse: frozenset[str] = frozenset()) -> T.StructType:
    """Declared columns with their types, nested ones with the fields found, then all further columns that were found.

    A declared column that wasn't found is an error, unless it is among ``sparse``.
    """
    there = {f.name: f for f in found.fields}
    nested = {f.name for f in declared.fields if isinstance(f.dataType, T.StructType)}
    missing = [f.name for f in declared.fields if f.name not in there and f.name not in nested | sparse]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    fields = []
    for f in declared.fields:
        if f.name in nested:  # rows without any nested field leave nothing of the column in the file
            held = there[f.name].dataType if f.name in there else None
            fields.append(T.StructField(f.name, held if isinstance(held, T.StructType) else T.StructType()))
        else:
            fields.append(f)
    known = set(declared.fieldNames())
    return T.StructType(fields + [f for f in found.fields if f.name not in known])


def has_broken_lines(spark: SparkSession, path: str) -> bool:
    """Whether quoted text runs over the end of a line. Only then must a file be read by one task instead of in splits."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def format_of(name: str, fmt: str | dict[str, str]) -> str:
    """The format of one input, from one for all or one per input."""
    return fmt if isinstance(fmt, str) else fmt.get(name, "parquet")


class Inputs:
    """Lazy access to the raw inputs of one folder."""

    def __init__(self, spark: SparkSession, input_dir: str, fmt: str | dict[str, str] = "parquet"):
        self.spark = spark
        self.input_dir = input_dir
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = {}

    def _read(self, name: str) -> DataFrame:
        if name not in self._frames:  # finding the fields of a file takes a pass over it
            self._frames[name] = read_input(self.spark, self.input_dir, name, format_of(name, self.fmt))
        return self._frames[name]

    @property
    def business(self) -> DataFrame:
        return self._read("business")

    @property
    def reviewer(self) -> DataFrame:
        return self._read("reviewer")

    @property
    def review(self) -> DataFrame:
        return self._read("review")

    @property
    def tip(self) -> DataFrame:
        return self._read("tip")

    @property
    def checkin(self) -> DataFrame:
        return self._read("checkin")

    @property
    def weather(self) -> DataFrame:
        return self._read("weather")

    @property
    def precipitation(self) -> DataFrame:
        return self._read("precipitation")
