"""Schema definitions for the feeds and tables. All timestamps are timezone-naive UTC."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*base_fields: StructField, **field_types: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by one field per keyword argument."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, dtype) for name, dtype in field_types.items()),
        ]
    )


_DETAIL_FIELDS = {
    "line": STRING,
    "status": STRING,
    "reason": STRING,
    "delay_time": STRING,
    "route": STRING,
}

STATUS_FEED = build_schema(
    id=LONG, timedetails=STRING, **_DETAIL_FIELDS, landed_at=TIMESTAMP_NTZ
)
STATUS_REPORT = build_schema(timedetails=STRING, **_DETAIL_FIELDS)
STATUS_HISTORY = build_schema(
    record_id=LONG,
    timedetails=STRING,
    **_DETAIL_FIELDS,
    ingestion_timestamp=TIMESTAMP_NTZ
)
STATUS_ARCHIVE = build_schema(*STATUS_HISTORY, report_date=DATE)
SYNC_FEED = build_schema(time_text=STRING, **_DETAIL_FIELDS)
TIMED_REPORT = build_schema(event_time=TIMESTAMP_NTZ, **_DETAIL_FIELDS)
FIRST_LANDINGS = build_schema(*TIMED_REPORT, first_landed_at=TIMESTAMP_NTZ)

ROUTE_DIMENSION = build_schema(route_key=LONG, line=STRING, route=STRING)
REASON_DIMENSION = build_schema(reason_key=LONG, reason=STRING)
REPORT_FACTS = build_schema(
    route_key=LONG,
    reason_key=LONG,
    timedetails=STRING,
    status=STRING,
    delay_time=STRING,
)

TYPED_STATUS = build_schema(
    id=LONG,
    event_time=TIMESTAMP_NTZ,
    line=STRING,
    status=STRING,
    reason=STRING,
    delay_minutes=INT,
    route=STRING,
    bad_time=BOOLEAN,
    bad_delay=BOOLEAN,
)

LOAD_LOG = build_schema(
    landing_date=DATE,
    rows_read=LONG,
    rejected=LONG,
    repeated=LONG,
    already_loaded=LONG,
    appended=LONG,
    first_id=LONG,
    last_id=LONG,
)

CSV_EXPORTS = build_schema(
    file_id=LONG, file_name=STRING, landed_at=TIMESTAMP_NTZ, csv_text=STRING
)
CSV_FILE_LOG = build_schema(
    file_id=LONG, duplicate_of=LONG, records_loaded=LONG, digest=STRING
)
CSV_RECORD = build_schema(record_id=STRING, timedetails=STRING, **_DETAIL_FIELDS)

ARRIVAL_POLLS = build_schema(
    poll_id=LONG, run_id=LONG, line_name=STRING, polled_at=TIMESTAMP_NTZ, body=STRING
)
POLL_MESSAGES = build_schema(poll_id=LONG, key=STRING, value=STRING)
REPLAYED_MESSAGES = build_schema(predicted_at=TIMESTAMP_NTZ, key=STRING, value=STRING)
POLL_OUTAGES = build_schema(
    run_id=LONG,
    silent_from=TIMESTAMP_NTZ,
    silent_until=TIMESTAMP_NTZ,
    gap_seconds=DOUBLE,
    failed_polls=LONG,
)

# The fields of a published prediction, in message order.
PREDICTION_JSON = build_schema(
    id=STRING,
    stationName=STRING,
    lineName=STRING,
    towards=STRING,
    expectedArrival=STRING,
    vehicleId=STRING,
    platformName=STRING,
    direction=STRING,
    destinationName=STRING,
    timestamp=STRING,
    timeToStation=LONG,
    currentLocation=STRING,
    timeToLive=STRING,
)

ARRIVALS = build_schema(
    id=STRING,
    station_name=STRING,
    line_name=STRING,
    towards=STRING,
    expected_arrival=TIMESTAMP_NTZ,
    vehicle_id=STRING,
    platform_name=STRING,
    direction=STRING,
    destination_name=STRING,
    predicted_at=TIMESTAMP_NTZ,
    time_to_station=LONG,
    current_location=STRING,
    time_to_live=TIMESTAMP_NTZ,
)

TOPIC_MESSAGES = build_schema(
    msg_offset=LONG,
    shard_id=LONG,
    appended_at=TIMESTAMP_NTZ,
    msg_key=STRING,
    msg_value=STRING,
)

LINE_LOOKUP = build_schema(
    line=STRING,
    line_code=STRING,
    transport_mode=STRING,
    operator_name=STRING,
    district=STRING,
)
STATION_OFFSETS = build_schema(station_name=STRING, offset_seconds=LONG)
JUNK_LITERALS = build_schema(junk_text=STRING)

# Schema of Spark's binaryFile data source.
BINARY_FILE = build_schema(
    path=STRING, modificationTime=TimestampType(), length=LONG, content=BinaryType()
)
