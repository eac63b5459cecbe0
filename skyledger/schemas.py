"""Schemas of the raw, daily and yearly tables."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DecimalType(18, 2)

# The four fields of a station file line, in file order.
STATION_FIELDS = ["date", "max_temp_C", "min_temp_C", "precipitation_MM"]
# A landed raw row: the station fields plus the source file name.
RAW_FIELDS = STATION_FIELDS + ["filename"]

STATION_FILE_SCHEMA = T.StructType([T.StructField(c, _S) for c in STATION_FIELDS])
RAW_SCHEMA = T.StructType([T.StructField(c, _S) for c in RAW_FIELDS])

# One cleaned reading, in output order.
CLEAN_COLUMNS = [
    "temperature_recorded_date", "max_temp_in_C", "min_temp_in_C",
    "precipitation_CM", "region", "file_name", "w_key",
]
MEASURES = ["max_temp_in_C", "min_temp_in_C", "precipitation_CM"]

# The stored daily table; ``year`` is the partition column.
DAILY_COLUMNS = [
    "rowid", "w_key", "region", "temperature_recorded_date", "max_temp_in_C",
    "min_temp_in_C", "precipitation_CM", "file_name", "year",
]
DAILY_SCHEMA = T.StructType([
    T.StructField("rowid", T.LongType()),
    T.StructField("w_key", _S),
    T.StructField("region", _S),
    T.StructField("temperature_recorded_date", T.DateType()),
    T.StructField("max_temp_in_C", _D),
    T.StructField("min_temp_in_C", _D),
    T.StructField("precipitation_CM", _D),
    T.StructField("file_name", _S),
    T.StructField("year", T.IntegerType()),
])
# What the read routes return for a daily row.
DAILY_READ_COLUMNS = DAILY_COLUMNS[:-1]

# One station-year summary, in output order.
SUMMARY_COLUMNS = ["region", "w_key", "avg_year", "avg_max_temp", "avg_min_temp", "total_precip_cm"]
SUMMARY_SCHEMA = T.StructType([
    T.StructField("region", _S),
    T.StructField("w_key", _S),
    T.StructField("avg_year", T.IntegerType()),
    T.StructField("avg_max_temp", _D),
    T.StructField("avg_min_temp", _D),
    T.StructField("total_precip_cm", _D),
])

# The stored yearly table.
YEARLY_COLUMNS = ["rowid", "w_key", "region", "avg_year", "avg_max_temp", "avg_min_temp", "total_precip_cm"]
YEARLY_SCHEMA = T.StructType([
    T.StructField("rowid", T.LongType()),
    T.StructField("w_key", _S),
    T.StructField("region", _S),
    T.StructField("avg_year", T.IntegerType()),
    T.StructField("avg_max_temp", _D),
    T.StructField("avg_min_temp", _D),
    T.StructField("total_precip_cm", _D),
])

REJECT_COLUMNS = CLEAN_COLUMNS + ["reason"]
