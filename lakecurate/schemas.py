"""Schemas of the raw exports and of the curated dataset."""

from __future__ import annotations

from pyspark.sql.types import (DateType, DoubleType, StringType, StructField, StructType,
                               TimestampType)

# The 13 positional fields of a meter export line, all nullable text.
FEED_COLUMNS = [
    "record_type", "meter_id", "service_point_id", "reading_type", "reading_quality",
    "reading_time", "reading_value", "obis_code", "ansi_code", "service_multiplier",
    "dst_flag", "account_number", "source_quality_code",
]

FEED_SCHEMA = StructType([StructField(name, StringType(), True) for name in FEED_COLUMNS])

# Columns a landing process adds to each stored feed line.
LOADER_COLUMNS = ["feed_file", "line_no", "landed_at"]

# Columns a curation appends to the feed columns, in output order.
DERIVED_COLUMNS = [
    "reading_date", "insert_date", "reading_timestamp", "reading_datestamp",
    "reading_type_desc", "reading_quality_desc",
]

CURATED_COLUMNS = FEED_COLUMNS + DERIVED_COLUMNS

_DERIVED_TYPES = {
    "reading_date": StringType(),
    "insert_date": DateType(),
    "reading_timestamp": TimestampType(),
    "reading_datestamp": DateType(),
    "reading_type_desc": StringType(),
    "reading_quality_desc": StringType(),
}


def _curated_field(name: str) -> StructField:
    if name == "reading_value":
        return StructField(name, DoubleType(), True)
    return StructField(name, _DERIVED_TYPES.get(name, StringType()), True)


CURATED_SCHEMA = StructType([_curated_field(name) for name in CURATED_COLUMNS])

# The curated dataset as read back from its day-partitioned layout: the partition key comes last.
CURATED_PARTITION_KEY = "reading_date"
CURATED_READBACK_SCHEMA = StructType(
    [f for f in CURATED_SCHEMA.fields if f.name != CURATED_PARTITION_KEY]
    + [StructField(CURATED_PARTITION_KEY, StringType(), True)]
)

# The six fields of a transaction export line. The summary job pivots on ``country``.
PURCHASE_COLUMNS = ["id", "customer_id", "product_id", "quantity", "paid_at", "country"]
PURCHASE_SCHEMA = StructType([StructField(name, StringType(), True) for name in PURCHASE_COLUMNS])

CODE_TABLE_SCHEMA = StructType([
    StructField("code", StringType(), True),
    StructField("label", StringType(), True),
])
