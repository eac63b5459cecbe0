"""Sources, sinks and streams checked against brute-force versions or round trips."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F
from skyledger.plans import readings as P
from skyledger.plans import exports as E
from skyledger.plans import tables as T
from skyledger.schemas import SUMMARY_SCHEMA
from tests.conftest import rows, source

_HREF = re.compile(r"""<a\s[^>]*?href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


def test_export_round_trip_and_json_lines(spark):
    src = source("sf0.001")
    back = E.export_csv(spark, src)
    cleaned = P.clean_daily_readings(spark, src)
    daily = back.where(F.col("dataset") == "daily").select(
        F.from_json("row_json", E.CLEAN_SCHEMA).alias("r")).select("r.*")
    assert rows(daily.collect()) == rows(cleaned.collect())
    yearly = back.where(F.col("dataset") == "yearly").select(
        F.from_json("row_json", SUMMARY_SCHEMA).alias("r")).select("r.*")
    assert rows(yearly.collect()) == rows(P.yearly_summary(spark, src).collect())
    lines = E.export_json_lines(spark, src)
    assert lines.where(F.col("table") == "daily").count() == T.load_daily_table(spark, src).count()
    assert lines.where(F.col("table") == "yearly").count() == T.load_yearly_table(spark, src).count()
    assert lines.where(F.get_json_object("json", "$.max_temp_in_C").isNull()).count() > 0
    assert lines.where(~F.col("json").contains('"max_temp_in_C"') & (F.col("table") == "daily")).count() == 0
    assert all(file.endswith(".json.gz") for file in lines.inputFiles())
