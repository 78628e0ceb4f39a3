"""Raw ticket sales and the typed bronze table.

The sales file arrives as text.  ``read_ticket_sales`` reads it with an
explicit all-text schema (Parquet or positional CSV), and ``type_bronze``
turns the text into typed columns, sending every line whose typed fields do
not parse to quarantine together with the first failing column.  Typing only
projects, so it runs as one scan with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.functions.clock import clock_digits, digits_to_seconds, parse_iso_date
from railyard.sources.schemas import (
    DATE_COLUMNS,
    MONEY,
    PRICE_COLUMN,
    RAW_TICKET_SCHEMA,
    TICKET_COLUMNS,
    TICKET_HEADERS,
    TIME_COLUMNS,
)

# Optional minus sign, digits, optional point with one or two digits.
PRICE_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"


def read_ticket_sales(spark: SparkSession, path: str, file_format: str | None = None) -> DataFrame:
    """Raw ticket rows, every column text, in the sales file's 18-column layout.

    CSV is read positionally with no header handling, so a header line inside
    the data is an ordinary row that typing later rejects.
    """
    fmt = file_format or ("csv" if path.lower().endswith((".csv", ".csv.gz")) else "parquet")
    if fmt == "csv":
        df = (
            spark.read.schema(RAW_TICKET_SCHEMA)
            .option("header", "false")
            .option("mode", "PERMISSIVE")
            .option("nullValue", "")
            .csv(path)
        )
    else:
        df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast("string").alias(c) for c in TICKET_COLUMNS])


def read_sales_by_header(spark: SparkSession, path: str) -> DataFrame:
    """Raw ticket rows from a sales CSV whose first line names the columns.

    Columns bind by their header names (``Transaction ID`` ... ``Refund
    Request``), which are renamed to snake case; every value stays text.  Any
    header line repeated inside the data stays an ordinary row for the
    cleaning rules to drop."""
    df = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    missing = [h for h in TICKET_HEADERS if h not in df.columns]
    if missing:
        raise ValueError(f"sales file lacks columns {missing}")
    return df.select(*[F.col(f"`{h}`").cast("string").alias(c) for h, c in zip(TICKET_HEADERS, TICKET_COLUMNS)])


def type_bronze(raw: DataFrame) -> DataFrame:
    """Typed bronze columns plus ``rejected_column``, the first column that failed
    to parse (NULL for an accepted row), and ``raw_line``, the raw text, so that
    rejected rows can be quarantined unchanged.

    Typing goes in steps, one projection each: trim, parse, then compare.  A
    step reads the finished columns of the one before, so each value is trimmed
    and parsed once, however many expressions use it."""
    parsers = dict.fromkeys(DATE_COLUMNS, parse_iso_date) | dict.fromkeys(TIME_COLUMNS, clock_digits) | {PRICE_COLUMN: _price}
    texts = [F.nullif(F.trim(c) if c in parsers else F.col(c), F.lit("")).alias(c) for c in TICKET_COLUMNS]
    lines = raw.select(*texts, F.struct(*TICKET_COLUMNS).alias("raw_line"))
    parsed = lines.select("*", *[parse(F.col(c)).alias(f"_{c}") for c, parse in parsers.items()])
    failures = [F.when(F.col(c).isNotNull() & F.col(f"_{c}").isNull(), F.lit(c)) for c in TICKET_COLUMNS if c in parsers]
    typed = [digits_to_seconds(F.col(f"_{c}")) if c in TIME_COLUMNS else F.col(f"_{c}" if c in parsers else c) for c in TICKET_COLUMNS]
    return parsed.select(*[value.alias(c) for c, value in zip(TICKET_COLUMNS, typed)], F.coalesce(*failures).alias("rejected_column"), "raw_line")


def _price(text: Column) -> Column:
    return F.when(text.rlike(PRICE_TEXT), text.try_cast(MONEY))


def typed_for_storage(raw: DataFrame) -> DataFrame:
    """Typed rows as stored once: the raw text is kept only for rejected rows."""
    typed = type_bronze(raw)
    return typed.withColumn("raw_line", F.when(F.col("rejected_column").isNotNull(), F.col("raw_line")))


def accepted_rows(typed: DataFrame) -> DataFrame:
    return typed.filter(F.col("rejected_column").isNull()).select(*TICKET_COLUMNS)


def rejected_rows(typed: DataFrame) -> DataFrame:
    return typed.filter(F.col("rejected_column").isNotNull()).select("raw_line.*", "rejected_column")


def split_bronze(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted bronze rows, quarantined raw rows with their first failing column)."""
    typed = type_bronze(raw)
    return accepted_rows(typed), rejected_rows(typed)


def bronze_tickets(raw: DataFrame) -> DataFrame:
    """Accepted bronze rows only."""
    return split_bronze(raw)[0]
