"""Jobs without reference SQL, checked against brute-force Python over the same rows."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from skyledger.plans import readings as P
from skyledger.plans import tables as T
from tests.conftest import source


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_stay_within_five_percent(spark, folder):
    src = source(folder)
    daily = T.load_daily_table(spark, src)
    exact_keys = {r.year: r.n for r in daily.groupBy("year").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in P.approx_distinct_daily_keys(spark, src).collect():
        assert abs(r.est_keys - exact_keys[r.year]) <= 0.05 * exact_keys[r.year]
    exact_stations = {r.year: r.n for r in daily.groupBy("year").agg(F.count_distinct("region").alias("n")).collect()}
    for r in P.approx_stations_per_year(spark, src).collect():
        assert abs(r.est_stations - exact_stations[r.year]) <= 0.05 * exact_stations[r.year]


def test_json_records_parse_back_to_the_stored_rows(spark):
    src = source("odd")
    stored = {r.rowid: r.asDict() for r in T.load_yearly_table(spark, src).collect()}
    records = T.json_records(spark, src).collect()
    assert len(records) == len(stored)
    for rec in records:
        obj = json.loads(rec.json, parse_float=Decimal)
        assert set(obj) == {"rowid", "w_key", "region", "avg_year", "avg_max_temp", "avg_min_temp", "total_precip_cm"}
        # decimals parse as Decimal and compare by value (10.00 == 10)
        assert obj == stored[rec.rowid]
