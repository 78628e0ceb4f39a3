"""The station lookup: station codes by name, used to name routes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.functions.text import fold
from railyard.sources.schemas import STATION_SCHEMA

# Long lookup names and the short forms that tickets use.
STATION_RENAMES = {
    "Edinburgh": "Edinburgh Waverley",
    "Swindon (Wilts)": "Swindon",
    "London St Pancras International": "London St Pancras",
    "Warrington Central": "Warrington",
    "Didcot Parkway": "Didcot",
    "Wakefield Westgate": "Wakefield",
}


def read_station_codes(spark: SparkSession, path: str, file_format: str | None = None) -> DataFrame:
    """Raw lookup rows (code, lat, long, station_name), all text."""
    fmt = file_format or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        return spark.read.schema(STATION_SCHEMA).option("header", "true").option("quote", "\u0000").csv(path)
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast("string").alias(f.name) for f in STATION_SCHEMA.fields])


def clean_station_name(raw: Column) -> Column:
    """The name without double quotes, long names in the short form of tickets.

    Renames compare without regard to case or trailing spaces.
    """
    name = F.regexp_replace(raw, '"', "")
    renamed = F
    for long_name, short_name in STATION_RENAMES.items():
        renamed = renamed.when(fold(name) == F.lit(long_name.upper()), F.lit(short_name))
    return renamed.otherwise(name)


def clean_station_lookup(stations: DataFrame) -> DataFrame:
    """(code, station_name): double quotes removed, long names renamed.  Repeated rows are kept."""
    return stations.select(
        F.regexp_replace(F.col("code"), '"', "").alias("code"),
        clean_station_name(F.col("station_name")).alias("station_name"),
    )
