"""Column names and declared schemas of the trip tables."""

from pyspark.sql import types as T

# The trip columns of a delivered monthly file, in file order.
TRIP_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "driver_id",
]

_LONG = T.LongType()
_DOUBLE = T.DoubleType()
_STRING = T.StringType()
_TS = T.TimestampNTZType()

TRIP_TYPES = {
    "VendorID": _LONG,
    "tpep_pickup_datetime": _TS,
    "tpep_dropoff_datetime": _TS,
    "passenger_count": _DOUBLE,
    "trip_distance": _DOUBLE,
    "RatecodeID": _LONG,
    "store_and_fwd_flag": _STRING,
    "PULocationID": _LONG,
    "DOLocationID": _LONG,
    "payment_type": _LONG,
    "fare_amount": _DOUBLE,
    "extra": _DOUBLE,
    "mta_tax": _DOUBLE,
    "tip_amount": _DOUBLE,
    "tolls_amount": _DOUBLE,
    "improvement_surcharge": _DOUBLE,
    "total_amount": _DOUBLE,
    "congestion_surcharge": _DOUBLE,
    "airport_fee": _DOUBLE,
    "driver_id": _LONG,
}

# A loaded trip row: where it came from, then the trip columns.
TRIPS_COLUMNS = ["source_row_id", "source_file"] + TRIP_COLUMNS

TRIPS_SCHEMA = T.StructType(
    [T.StructField("source_row_id", _LONG), T.StructField("source_file", _STRING)]
    + [T.StructField(c, TRIP_TYPES[c]) for c in TRIP_COLUMNS]
)

REDELIVERIES_SCHEMA = T.StructType(
    [
        T.StructField("source_row_id", _LONG),
        T.StructField("source_file", _STRING),
        T.StructField("redelivered_at", _TS),
    ]
    + [T.StructField(c, TRIP_TYPES[c]) for c in TRIP_COLUMNS]
)

# The all-text landing table: the trip columns, every one a string.
RAW_TEXT_SCHEMA = T.StructType([T.StructField(c, _STRING) for c in TRIP_COLUMNS])

ZONES_SCHEMA = T.StructType(
    [
        T.StructField("location_id", _LONG),
        T.StructField("borough", _STRING),
        T.StructField("zone", _STRING),
        T.StructField("service_zone", _STRING),
    ]
)

# Identity of a trip across deliveries: a redelivered row keeps these five values.
TRIP_KEY_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
]

# Order of trips within a vendor: pickup, dropoff, then the other trip columns in file order.
VENDOR_ORDER_COLUMNS = ["tpep_pickup_datetime", "tpep_dropoff_datetime"] + [
    c for c in TRIP_COLUMNS if c not in ("tpep_pickup_datetime", "tpep_dropoff_datetime")
]


def text_schema(columns):
    """An all-string schema over the given column names, for positional text reads."""
    return T.StructType([T.StructField(c, _STRING) for c in columns])
