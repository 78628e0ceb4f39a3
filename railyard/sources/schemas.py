"""Column names and types of the raw and typed ticket tables."""

from __future__ import annotations

from pyspark.sql.types import DateType, DecimalType, IntegerType, StringType, StructField, StructType

# The sales file's 18 columns, in file order.
TICKET_COLUMNS = [
    "transaction_id",
    "date_of_purchase",
    "time_of_purchase",
    "purchase_type",
    "payment_method",
    "railcard",
    "ticket_class",
    "ticket_type",
    "price",
    "departure_station",
    "arrival_destination",
    "date_of_journey",
    "departure_time",
    "arrival_time",
    "actual_arrival_time",
    "journey_status",
    "reason_for_delay",
    "refund_request",
]

# The header line of the sales file, in the same order.
TICKET_HEADERS = [
    "Transaction ID",
    "Date of Purchase",
    "Time of Purchase",
    "Purchase Type",
    "Payment Method",
    "Railcard",
    "Ticket Class",
    "Ticket Type",
    "Price",
    "Departure Station",
    "Arrival Destination",
    "Date of Journey",
    "Departure Time",
    "Arrival Time",
    "Actual Arrival Time",
    "Journey Status",
    "Reason for Delay",
    "Refund Request",
]

DATE_COLUMNS = ["date_of_purchase", "date_of_journey"]
TIME_COLUMNS = ["time_of_purchase", "departure_time", "arrival_time", "actual_arrival_time"]
PRICE_COLUMN = "price"
TEXT_COLUMNS = [c for c in TICKET_COLUMNS if c not in DATE_COLUMNS + TIME_COLUMNS + [PRICE_COLUMN]]

MONEY = DecimalType(10, 2)

RAW_TICKET_SCHEMA = StructType([StructField(c, StringType(), True) for c in TICKET_COLUMNS])


def _bronze_type(column: str):
    if column in DATE_COLUMNS:
        return DateType()
    if column in TIME_COLUMNS:
        return IntegerType()
    if column == PRICE_COLUMN:
        return MONEY
    return StringType()


BRONZE_SCHEMA = StructType([StructField(c, _bronze_type(c), True) for c in TICKET_COLUMNS])

STATION_SCHEMA = StructType(
    [
        StructField("code", StringType(), True),
        StructField("lat", StringType(), True),
        StructField("long", StringType(), True),
        StructField("station_name", StringType(), True),
    ]
)
