"""Exact values on a hand-made set of 14 raw rows in 4 station-years.

The rows cover all-missing years, ties at half a hundredth, a leap day,
gaps in different columns and the zero-filled mean.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from skyledger.operators import tables as TB
from skyledger.operators.clean import clean_daily_readings
from skyledger.operators.summary import (departures_from_normal, normals_from_daily, records_from_daily,
                                         yearly_summary)
from skyledger.schemas import RAW_SCHEMA

FOURTEEN = [
    ("19950101", "-9999", "-9999", "-9999", "USC00132977.txt"),
    ("19950102", "-9999", "-9999", "-9999", "USC00132977.txt"),
    ("19950103", "-9999", "-9999", "-9999", "USC00132977.txt"),
    ("19960228", "1", "-1", "3", "USC00132977.txt"),
    ("19960229", "0", "0", "0", "USC00132977.txt"),
    ("19960301", "0", "0", "1270", "USC00132977.txt"),
    ("19961231", "0", "0", "0", "USC00132977.txt"),
    ("19850101", "-22", "-128", "94", "USC00336196.txt"),
    ("19850102", "-122", "-217", "0", "USC00336196.txt"),
    ("19850410", "-9999", "-244", "-9999", "USC00336196.txt"),
    ("19851231", "11", "-9999", "25", "USC00336196.txt"),
    ("19860101", "100", "0", "0", "USC00336196.txt"),
    ("19860102", "200", "50", "10", "USC00336196.txt"),
    ("19860103", "-9999", "100", "5", "USC00336196.txt"),
]

D = Decimal


@pytest.fixture
def raw(spark):
    return spark.createDataFrame(FOURTEEN, RAW_SCHEMA)


def test_zero_filled_yearly_summary(raw):
    got = {r.w_key: (r.avg_max_temp, r.avg_min_temp, r.total_precip_cm)
           for r in yearly_summary(clean_daily_readings(raw)).collect()}
    assert got == {
        "USC00132977-1995": (D("0.00"), D("0.00"), D("0.00")),
        "USC00132977-1996": (D("0.03"), D("-0.03"), D("127.30")),
        "USC00336196-1985": (D("-3.33"), D("-14.73"), D("11.90")),
        "USC00336196-1986": (D("10.00"), D("5.00"), D("1.50")),
    }


def test_skip_missing_yearly_summary(raw):
    got = {r.w_key: (r.avg_max_temp, r.avg_min_temp)
           for r in yearly_summary(clean_daily_readings(raw), missing="skip").collect()}
    assert got["USC00132977-1995"] == (None, None)
    assert got["USC00336196-1985"] == (D("-4.43"), D("-19.63"))
    assert got["USC00336196-1986"][0] == D("15.00")


def test_station_normals_skip_missing_readings_and_keep_leap_days(spark):
    rows = [
        ("S1", dt.date(2020, 2, 29), D("10.00"), D("-1.05"), None),
        ("S1", dt.date(2024, 2, 29), D("11.00"), D("-1.00"), D("0.30")),
        ("S1", dt.date(2021, 3, 1), None, None, None),
        ("S1", dt.date(2022, 3, 1), D("5.01"), D("0.00"), D("0.00")),
        ("S1", dt.date(2023, 3, 1), D("5.00"), None, D("1.00")),
        ("S2", dt.date(2021, 3, 1), None, None, None),
    ]
    daily = spark.createDataFrame(rows, "region string, temperature_recorded_date date, max_temp_in_C decimal(18,2), "
                                        "min_temp_in_C decimal(18,2), precipitation_CM decimal(18,2)")
    got = {(r.region, r.month, r.day): (r.n_days, r.normal_max_temp, r.normal_min_temp, r.normal_precip_cm)
           for r in normals_from_daily(daily).collect()}
    assert got == {
        ("S1", 2, 29): (2, D("10.50"), D("-1.03"), D("0.30")),
        ("S1", 3, 1): (3, D("5.01"), D("0.00"), D("0.50")),
        ("S2", 3, 1): (1, None, None, None),
    }


def test_partial_overlapping_and_repeat_loads(spark, raw, scratch):
    path = f"{scratch}/daily"
    cleaned = clean_daily_readings(raw)
    first = spark.createDataFrame(FOURTEEN[:10], RAW_SCHEMA)
    second = spark.createDataFrame(FOURTEEN[5:], RAW_SCHEMA)
    assert TB.load_daily(spark, path, clean_daily_readings(first)).added == 10
    before = {r.w_key: r.rowid for r in TB.read_daily(spark, path).collect()}
    assert TB.append_daily(spark, path, clean_daily_readings(second)).added == 4
    assert TB.append_daily(spark, path, cleaned).added == 0
    after = {r.w_key: r.rowid for r in TB.read_daily(spark, path).collect()}
    assert all(after[k] == v for k, v in before.items())
    assert sorted(after.values()) == list(range(1, 15))


def test_conflict_mode_fails_before_writing(spark, raw, scratch):
    path = f"{scratch}/daily"
    cleaned = clean_daily_readings(raw)
    TB.load_daily(spark, path, cleaned)
    with pytest.raises(TB.KeyConflictError):
        TB.append_daily(spark, path, cleaned, on_conflict="error")
    assert TB.read_daily(spark, path).count() == 14


def test_departures_keep_every_day_including_a_null_station(spark):
    rows = [
        (1, "2020-03-01-S1", "S1", dt.date(2020, 3, 1), D("4.00"), D("-1.00"), D("0.10")),
        (2, "2021-03-01-S1", "S1", dt.date(2021, 3, 1), D("6.01"), None, D("0.30")),
        (3, "2021-03-02-S1", "S1", dt.date(2021, 3, 2), None, None, None),
        (4, "2021-03-01-", None, dt.date(2021, 3, 1), D("1.00"), D("1.00"), D("0.00")),
    ]
    daily = spark.createDataFrame(rows, "rowid long, w_key string, region string, temperature_recorded_date date, "
                                        "max_temp_in_C decimal(18,2), min_temp_in_C decimal(18,2), "
                                        "precipitation_CM decimal(18,2)")
    got = {r.rowid: (r.normal_max_temp, r.max_departure, r.normal_min_temp, r.min_departure, r.precip_departure)
           for r in departures_from_normal(daily).collect()}
    assert got == {
        1: (D("5.01"), D("-1.01"), D("-1.00"), D("0.00"), D("-0.10")),
        2: (D("5.01"), D("1.00"), D("-1.00"), None, D("0.10")),
        3: (None, None, None, None, None),
        4: (D("1.00"), D("0.00"), D("1.00"), D("0.00"), D("0.00")),
    }


def test_station_records_keep_the_earliest_year_of_a_tie(spark):
    rows = [
        ("S1", dt.date(2001, 7, 4), D("30.00"), D("-1.00"), D("0.50")),
        ("S1", dt.date(1999, 7, 4), D("30.00"), D("-1.00"), None),
        ("S1", dt.date(2003, 7, 4), D("29.00"), D("-2.50"), D("0.50")),
        ("S1", dt.date(2005, 7, 4), None, None, None),
        ("S2", dt.date(2000, 7, 4), None, D("5.00"), None),
    ]
    daily = spark.createDataFrame(rows, "region string, temperature_recorded_date date, max_temp_in_C decimal(18,2), "
                                        "min_temp_in_C decimal(18,2), precipitation_CM decimal(18,2)")
    got = {(r.region, r.month, r.day): tuple(r)[3:] for r in records_from_daily(daily).collect()}
    assert got == {
        ("S1", 7, 4): (D("30.00"), 1999, D("-2.50"), 2003, D("0.50"), 2001),
        ("S2", 7, 4): (None, None, D("5.00"), 2000, None, None),
    }

