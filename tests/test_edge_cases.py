"""Edge cases of parsing, station ids, links and request routing."""

from __future__ import annotations

from decimal import Decimal

import pytest

from skyledger.functions import readings as R
from skyledger.operators.requests import parse_api_requests
from skyledger.sources.links import anchor_hrefs, station_links


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr("v").alias("o")).first().o


@pytest.mark.parametrize("text,expected", [
    ("19850230", None), ("2020-01-01", None), ("date", None), (None, None), ("00000000", None),
    (" 19960229 ", "1996-02-29"), ("19970229", None), ("<html>", None),
])
def test_compact_dates(spark, text, expected):
    got = one(spark, R.compact_date, text)
    assert (got.isoformat() if got else None) == expected


# damaged dates, made up for the test
@pytest.mark.parametrize("text", ["1985122T", "1985012\u0001", "1985 122", "198501-2", "+9850102", "-9850102", "1985010\u0662", "198501T2"])
def test_eight_characters_that_are_no_digits_are_no_date(spark, text):
    assert one(spark, R.compact_date, text) is None


@pytest.mark.parametrize("text,expected", [
    ("x", None), ("", None), ("NaN", None), ("nan", None), ("M", None), ("T", None), (None, None),
    ("-9999", None), ("  -9999", None), ("-9999.0", None), ("9999", 9999),
    ("  -22", -22), ("12.0", 12), ("-12.9", -12), ("+5", 5),
])
def test_whole_tenths(spark, text, expected):
    assert one(spark, R.whole_tenths, text) == expected


def test_scaling_keeps_two_decimals(spark):
    assert one(spark, R.scaled, 254, "v int") == Decimal("25.40")
    assert one(spark, R.scaled, -22, "v int") == Decimal("-2.20")
    assert one(spark, R.scaled, 9999, "v int") == Decimal("999.90")


@pytest.mark.parametrize("name,expected", [
    ("USC9.txt", "USC9"), ("USC9.TXT", "USC9.TXT"), ("USC00200001.csv", "USC00200001.csv"), ("a.txt.txt", "a"),
])
def test_station_ids(spark, name, expected):
    assert one(spark, R.station_id, name) == expected


def test_anchor_parsing_is_case_blind_and_decodes_entities():
    page = ('<A HREF="/a/USC1.txt">x</a><a name="top">no</a><a href=\'/b?x=1&amp;y=2\'>y</a>'
            '<a href>empty</a><!-- <a href="/hidden"> -->')
    assert anchor_hrefs(page) == ["/a/USC1.txt", "/b?x=1&y=2", ""]


def test_station_link_pattern(spark):
    hrefs = ["/a/USC1.txt", "/a/USC1.txt", "/CSS.md", "/USC2.txt?raw=1", "/USW1.txt", "/usc1.txt", "/USC1/",
             "SCU-notes.txt"]
    links = spark.createDataFrame([("p", i + 1, h) for i, h in enumerate(hrefs)], "url string, pos int, href string")
    kept = [r.filename for r in station_links(links).orderBy("pos").collect()]
    assert kept == ["USC1.txt", "USC1.txt", "CSS.md", "USC2.txt?raw=1", "SCU-notes.txt"]


def test_request_routes(spark):
    paths = [
        ("GET", "/api/weather/transf/count"), ("GET", "/api/weather/agg/count"), ("GET", "/api/weather/1/100"),
        ("GET", "/api/weather/stats/5/9"), ("HEAD", "/api/weather/filter/USC1/2000-01-01"),
        ("GET", "/api/weather/stats/filter/1999/USC1"), ("POST", "/api/weather/1/100"),
        ("GET", "/api/weather/1/100/"), ("GET", "/api/weather/10.5/20"), ("GET", "/api/weather/filter/USC1%20/x"),
        ("GET", "/api/other"), ("GET", "/api/weather/-5/last"),
    ]
    df = spark.createDataFrame([(i, m, p) for i, (m, p) in enumerate(paths)], "request_id long, method string, path string")
    got = {r.request_id: (r.route, r.valid) for r in parse_api_requests(df).collect()}
    assert [got[i] for i in range(len(paths))] == [
        ("daily_count", True), ("yearly_count", True), ("daily_page", True), ("yearly_page", True),
        ("daily_lookup", True), ("yearly_lookup", True), ("daily_page", False), (None, False),
        ("daily_page", False), ("daily_lookup", True), (None, False), ("daily_page", False),
    ]
    parsed = {r.request_id: r for r in parse_api_requests(df).collect()}
    assert parsed[9].region == "USC1 "
    assert (parsed[2].lower, parsed[2].upper) == (1, 100)


def test_shuffle_partitions_follow_the_shuffle_volume():
    from skyledger.session import shuffle_partitions_for

    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * 1024**4) == 409600
    assert shuffle_partitions_for(300 * 1024**2, target_partition_mb=100, minimum=1) == 3


def test_numbering_partitions_follow_the_batch_size(spark):
    from skyledger.operators.keys import id_partitions

    cores = spark.sparkContext.defaultParallelism
    assert id_partitions(spark, 0) == 1
    assert id_partitions(spark, 10_000) == 1
    assert id_partitions(spark, 10**6) == min(cores, 20)
    assert id_partitions(spark, 10**12) == 500_000


def test_plain_numbers_are_read_without_trimming(spark):
    # values made up for the test
    values = spark.createDataFrame([("12",), (" 12\t",), (" -9999",)], "v string")
    tenths = values.select(R.whole_tenths("v").alias("o"))
    assert [row.o for row in tenths.collect()] == [12, 12, None]
    assert tenths._jdf.queryExecution().optimizedPlan().toString().count("trim(") == 1


@pytest.mark.parametrize("text", [" 1990101", "1990101 ", "\t990-1-1"])
def test_eight_characters_with_white_space_around_a_date_are_no_date(spark, text):
    assert one(spark, R.compact_date, text) is None
