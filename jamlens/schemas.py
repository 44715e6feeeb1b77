"""Column names, types and widths shared by every job."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Local time zone of the road network the dashboards report on.
LOCAL_ZONE = "America/New_York"

HOURS = list(range(24))
HOUR_COLUMNS = [f"Hour{h}" for h in HOURS]

# The 15 columns of a vendor occurrence row, in the vendor's order.
OCCURRENCE_SCHEMA = StructType(
    [
        StructField("BottleneckSummaryIndex", IntegerType()),
        StructField("Id", StringType()),
        StructField("StartDate", StringType()),
        StructField("EndDate", StringType()),
        StructField("FromIntersectionName", StringType()),
        StructField("ToIntersectionName", StringType()),
        StructField("Direction", StringType()),
        StructField("MaxDurationMinutes", IntegerType()),
        StructField("StartSegmentOffsetMiles", DoubleType()),
        StructField("EndSegmentOffsetMiles", DoubleType()),
        StructField("MaxLengthMiles", DoubleType()),
        StructField("FromPointLat", DoubleType()),
        StructField("FromPointLon", DoubleType()),
        StructField("ToPointLat", DoubleType()),
        StructField("ToPointLon", DoubleType()),
    ]
)
OCCURRENCE_COLUMNS = OCCURRENCE_SCHEMA.names

# Raw occurrences as extracted, with the report archive they came from.
RAW_OCCURRENCE_SCHEMA = StructType([StructField("report_file", StringType())] + OCCURRENCE_SCHEMA.fields)
RAW_OCCURRENCE_COLUMNS = RAW_OCCURRENCE_SCHEMA.names

# A location is the exact text of both intersection names and the direction.
LOCATION_COLUMNS = ["FromIntersectionName", "ToIntersectionName", "Direction"]

# The 46-column wide fact, in load order.
WIDE_SCHEMA = StructType(
    [
        StructField("BottleneckSummaryIndex", IntegerType()),
        StructField("Id", StringType()),
        StructField("StartDateUTC", TimestampNTZType()),
        StructField("EndDateUTC", TimestampNTZType()),
        StructField("FromIntersectionName", StringType()),
        StructField("ToIntersectionName", StringType()),
        StructField("Direction", StringType()),
        StructField("MaxDurationMinutes", IntegerType()),
        StructField("StartSegmentOffsetMiles", DoubleType()),
        StructField("EndSegmentOffsetMiles", DoubleType()),
        StructField("MaxLengthMiles", DoubleType()),
        StructField("FromPointLat", DoubleType()),
        StructField("FromPointLon", DoubleType()),
        StructField("ToPointLat", DoubleType()),
        StructField("ToPointLon", DoubleType()),
        StructField("StartDateET", TimestampNTZType()),
        StructField("EndDateET", TimestampNTZType()),
        StructField("StartHourET", IntegerType()),
        StructField("StartMinuteET", IntegerType()),
        StructField("EndHourET", IntegerType()),
        StructField("EndMinuteET", IntegerType()),
        StructField("TotalImpactFactor", DoubleType()),
    ]
    + [StructField(c, DoubleType()) for c in HOUR_COLUMNS]
)
WIDE_COLUMNS = WIDE_SCHEMA.names

# Text widths of the warehouse fact (characters).
TEXT_WIDTHS = {"Id": 36, "FromIntersectionName": 50, "ToIntersectionName": 50, "Direction": 15}

# Name of the occurrence member inside a vendor report archive.
OCCURRENCE_MEMBER = "BottleneckOccurrences.csv"

LABEL_SCHEMA = StructType(
    [StructField("label_file", StringType()), StructField("row_index", LongType())]
    + OCCURRENCE_SCHEMA.fields
    + [StructField("label", StringType())]
)

SEGMENT_SCHEMA = StructType(
    [
        StructField("segment_id", LongType()),
        StructField("map_version", DoubleType()),
        StructField("route_id", StringType()),
        StructField("station_direction", StringType()),
        StructField("begin_mile", StringType()),
        StructField("end_mile", StringType()),
        StructField("valid_from", DateType()),
        StructField("valid_to", DateType()),
    ]
)

CORRIDOR_SCHEMA = StructType(
    [
        StructField("corridor", StringType()),
        StructField("route_id", StringType()),
        StructField("station_direction", StringType()),
        StructField("lo_mile", DoubleType()),
        StructField("hi_mile", DoubleType()),
        StructField("audit_direction", StringType()),
        StructField("min_lat", DoubleType()),
        StructField("max_lat", DoubleType()),
        StructField("min_lon", DoubleType()),
        StructField("max_lon", DoubleType()),
    ]
)

COUNT_SUMMARY_SCHEMA = StructType(
    [
        StructField("DateET", DateType()),
        StructField("TotalCount", IntegerType()),
        StructField("Hour", IntegerType()),
        StructField("Count", IntegerType()),
    ]
)

IMPACT_SUMMARY_SCHEMA = StructType(
    [
        StructField("DateET", DateType()),
        StructField("TotalImpactFactor", DoubleType()),
        StructField("Hour", IntegerType()),
        StructField("ImpactFactor", DoubleType()),
    ]
)

REQUEST_SCHEMA = StructType(
    [
        StructField("corridor", StringType()),
        StructField("reportName", StringType()),
        StructField("unit", StringType()),
        StructField("startDate", StringType()),
        StructField("endDate", StringType()),
        StructField("mapVersion", StringType()),
        StructField("segmentIds", ArrayType(LongType())),
    ]
)
