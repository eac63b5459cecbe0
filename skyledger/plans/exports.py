"""Jobs that export the tables and read the exports back for checking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.operators.summary import yearly_summary
from skyledger.plans.inputs import cleaned_readings
from skyledger.plans.stored import stored_daily, stored_yearly
from skyledger.schemas import SUMMARY_SCHEMA
from skyledger.sources import exports as EX
from skyledger.workspace import path_exists, scratch_folder

CLEAN_SCHEMA = T.StructType([
    T.StructField("temperature_recorded_date", T.DateType()),
    T.StructField("max_temp_in_C", T.DecimalType(18, 2)),
    T.StructField("min_temp_in_C", T.DecimalType(18, 2)),
    T.StructField("precipitation_CM", T.DecimalType(18, 2)),
    T.StructField("region", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("w_key", T.StringType()),
])


def export_daily_and_yearly(spark: SparkSession, source_dir: str, root: str, mode: str = "errorifexists") -> None:
    """Export the cleaned daily rows and the yearly summary as headed CSV folders.

    With ``mode="errorifexists"`` nothing is written if either folder is there already.
    """
    taken = [name for name in ("daily", "yearly") if path_exists(spark, f"{root}/{name}")]
    if taken and mode in ("error", "errorifexists"):
        raise FileExistsError(f"{root} already holds {' and '.join(taken)}")
    cleaned = cleaned_readings(spark, source_dir)
    EX.export_csv(cleaned, f"{root}/daily", mode=mode)
    EX.export_csv(yearly_summary(cleaned), f"{root}/yearly", mode=mode)


def _as_json(df: DataFrame, dataset: str) -> DataFrame:
    return df.select(F.lit(dataset).alias("dataset"),
                     F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row_json"))


def export_csv(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Export both datasets as CSV, then read the folders back as JSON objects per row."""
    root = root or scratch_folder(spark, "export")
    export_daily_and_yearly(spark, source_dir, root)
    daily = EX.read_export(spark, f"{root}/daily", CLEAN_SCHEMA)
    yearly = EX.read_export(spark, f"{root}/yearly", SUMMARY_SCHEMA)
    return _as_json(daily, "daily").unionByName(_as_json(yearly, "yearly"))


def export_json_lines(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write both stored tables as JSON lines and read the lines back."""
    root = root or scratch_folder(spark, "json-lines")
    EX.export_json_lines(stored_daily(spark, source_dir), f"{root}/daily")
    EX.export_json_lines(stored_yearly(spark, source_dir), f"{root}/yearly")
    out = []
    for name in ("daily", "yearly"):
        lines = EX.read_json_lines(spark, f"{root}/{name}")
        out.append(lines.select(F.lit(name).alias("table"),
                                F.get_json_object("json", "$.rowid").cast("long").alias("rowid"), "json"))
    return out[0].unionByName(out[1])
