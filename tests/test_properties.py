"""Property tests: the column expressions and the calendar-day normals agree with
plain-Python readings of the rules.

Each example is a list of values evaluated in one Spark job, so a few
examples cover hundreds of inputs.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.functions import readings as R
from skyledger.operators.summary import normals_from_daily

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

_NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
_WS = " \t\n\r\f\v"


def tenths_reference(text: str | None) -> int | None:
    if text is None:
        return None
    t = text.strip(_WS)
    if not _NUMBER.fullmatch(t):
        return None
    whole = int(Decimal(t))  # int() of a Decimal cuts toward zero
    if not -2**31 <= whole < 2**31 or whole == -9999:
        return None
    return whole


def date_reference(text: str | None) -> dt.date | None:
    if text is None:
        return None
    t = text.strip(_WS)
    if not re.fullmatch(r"[0-9]{8}", t):
        return None
    try:
        return dt.date(int(t[:4]), int(t[4:6]), int(t[6:]))
    except ValueError:
        return None


measure_text = st.one_of(
    st.none(),
    st.integers(-20000, 20000).map(str),
    st.decimals(-20000, 20000, places=2, allow_nan=False, allow_infinity=False).map(str),
    st.sampled_from(["-9999", "  -9999", "-9999.0", "9999", "x", "", "NaN", "nan", "M", "T", " 12 ", "+7", "-0", "1e3",
                     "12.", ".5", "--1", "99999999999"]),
    st.text(alphabet=" \t-+.0123456789xe", max_size=6),
)

date_text = st.one_of(
    st.none(),
    st.dates(dt.date(1900, 1, 1), dt.date(2100, 12, 31)).map(lambda d: d.strftime("%Y%m%d")),
    st.text(alphabet="0123456789", min_size=8, max_size=8),
    st.sampled_from(["19850230", "00000000", " 19960229 ", "2013-02-30", "DATE", "", "1985010"]),
)


@SETTINGS
@given(values=st.lists(measure_text, min_size=1, max_size=60))
def test_measure_parsing_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.o for r in df.select(R.whole_tenths("v").alias("o")).collect()]
    assert got == [tenths_reference(v) for v in values]


@SETTINGS
@given(values=st.lists(date_text, min_size=1, max_size=60))
def test_date_parsing_matches_the_calendar(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.o for r in df.select(R.compact_date("v").alias("o")).collect()]
    assert got == [date_reference(v) for v in values]


@SETTINGS
@given(pairs=st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**9)), min_size=1, max_size=60))
def test_rounding_is_exact_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "t long, n long")
    got = [r.o for r in df.select(R.hundredths_to_decimal(R.half_away_quotient(F.col("t"), F.col("n"))).alias("o")).collect()]
    want = []
    for t, n in pairs:
        q = (Decimal(abs(t)) / Decimal(n)).quantize(Decimal(1), rounding=ROUND_HALF_UP)
        want.append((q if t >= 0 else -q) / 100)
    assert got == [w.quantize(Decimal("0.01")) for w in want]


def _half_away_mean(values: list[Decimal]) -> Decimal | None:
    if not values:
        return None
    t = sum(int(v * 100) for v in values)
    q = (Decimal(abs(t)) / Decimal(len(values))).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    return ((q if t >= 0 else -q) / 100).quantize(Decimal("0.01"))


def _calendar_day(year: int, month_day: tuple[int, int]) -> dt.date | None:
    try:
        return dt.date(year, *month_day)
    except ValueError:
        return None


measure_value = st.one_of(st.none(), st.integers(-5000, 5000).map(lambda v: Decimal(v) / 100))
stored_day = st.tuples(
    st.sampled_from(["S1", "S2", None]),
    st.builds(_calendar_day, st.integers(1995, 2005), st.sampled_from([(2, 28), (2, 29), (3, 1), (12, 31)]))
    .filter(lambda d: d is not None),
    measure_value, measure_value, measure_value,
)


@SETTINGS
@given(rows=st.lists(stored_day, min_size=1, max_size=80))
def test_normals_match_a_brute_force_mean_per_calendar_day(spark, rows):
    daily = spark.createDataFrame(rows, "region string, temperature_recorded_date date, max_temp_in_C decimal(18,2), "
                                        "min_temp_in_C decimal(18,2), precipitation_CM decimal(18,2)")
    got = {(r.region, r.month, r.day): (r.n_days, r.normal_max_temp, r.normal_min_temp, r.normal_precip_cm)
           for r in normals_from_daily(daily).collect()}
    groups: dict[tuple, list[tuple]] = {}
    for region, day, *measures in rows:
        groups.setdefault((region, day.month, day.day), []).append(measures)
    want = {
        key: (len(ms), *(_half_away_mean([m[i] for m in ms if m[i] is not None]) for i in range(3)))
        for key, ms in groups.items()
    }
    assert got == want

