"""Station series on small made-up tables, and trends against SQL within rounding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from skyledger.operators import keys, series
from skyledger.plans import series as jobs
from tests.conftest import duck, source

SCHEMA = ("region string, temperature_recorded_date date, max_temp_in_C decimal(18,2), "
          "min_temp_in_C decimal(18,2), precipitation_CM decimal(18,2)")


def stored(spark, days):
    """Made-up stored rows of one station in May 2001: day of the month, high, low and precipitation."""
    number = lambda x: None if x is None else Decimal(x)
    return spark.createDataFrame([("A", dt.date(2001, 5, day), *map(number, rest)) for day, *rest in days], SCHEMA)


def test_missing_days_lie_on_the_line(spark):
    days = stored(spark, [(1, "10.00", None, "0.00"), (4, "16.00", "-1.00", None), (6, "16.01", "-1.01", "1.00")])
    out = series.complete_daily_series(days).orderBy("temperature_recorded_date").collect()
    assert [str(r["max_temp_in_C"]) for r in out] == ["10.00", "12.00", "14.00", "16.00", "16.01", "16.01"]
    assert [r["max_estimated"] for r in out] == [False, True, True, False, True, False]
    assert [str(r["min_temp_in_C"]) for r in out] == ["None", "None", "None", "-1.00", "-1.01", "-1.01"]
    assert [r["precipitation_CM"] for r in out] == [Decimal("0.00"), None, None, None, None, Decimal("1.00")]


def test_unknown_neighbours_leave_a_spell_open(spark):
    days = stored(spark, [(d, None, None, wet) for d, wet in ((2, "0.00"), (3, "0.00"), (4, "0.10"), (5, "0.00"), (6, None), (8, "0.00"))])
    out = series.dry_spells(days).orderBy("start_date").collect()
    assert [(r["start_date"].day, r["n_days"], r["open_start"], r["open_end"]) for r in out] == [
        (2, 2, True, False), (5, 1, False, True), (8, 1, True, True)]


@pytest.mark.parametrize("job", [series.complete_daily_series, series.dry_spells])
def test_a_task_gets_a_bounded_number_of_rows(spark, monkeypatch, job):
    # made-up days of 40 stations without rain
    days = stored(spark, [(d, "1.00", "0.00", "0.00") for d in (1, 2)]).drop("region").crossJoin(spark.range(40).select(F.col("id").cast("string").alias("region")))
    monkeypatch.setattr(keys, "ROWS_PER_ID_PARTITION", 80)
    assert job(days).select(F.spark_partition_id()).distinct().count() == 4


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_trends_equal_the_slope_of_departures(spark, folder):
    got = {r["region"]: tuple(r)[1:] for r in jobs.temperature_trends(spark, source(folder)).collect()}
    expected = {r[0]: r[1:] for r in duck(source(folder)).execute(jobs.TEMPERATURE_TRENDS_SQL).fetchall()}
    assert got.keys() == expected.keys() and got
    for region, row in got.items():
        assert row == pytest.approx(expected[region], rel=1e-6, abs=1e-6), region
