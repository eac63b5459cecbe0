"""Table properties and physical-plan checks.

* ids are exactly 1..N and do not depend on how the input is partitioned;
* a second load adds nothing; paging covers the table exactly once;
* filters reach the Parquet scan; cleaning has no Python stage; the yearly
  rollup shuffles once; calendar-day normals read only the columns they use
  and combine their sums before the shuffle.
"""

from __future__ import annotations

import io
import os
from contextlib import redirect_stdout

from pyspark.sql import functions as F
from skyledger.operators import tables as TB
from skyledger.operators.clean import clean_daily_readings
from skyledger.operators.keys import with_rowid
from skyledger.plans import readings as P
from skyledger.plans.inputs import cleaned_readings
from skyledger.plans.stored import stored_daily, stored_yearly
from skyledger.schemas import RAW_SCHEMA
from skyledger.workspace import forget
from tests.conftest import source


def plan_of(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_rowids_do_not_depend_on_partitioning(spark):
    src = source("sf0.001")
    keys = stored_daily(spark, src).select("w_key", "region", "temperature_recorded_date")
    a = {r.w_key: r.rowid for r in with_rowid(keys.repartition(7), TB.DAILY_ORDER).collect()}
    b = {r.w_key: r.rowid for r in with_rowid(keys.repartition(1), TB.DAILY_ORDER, num_partitions=3).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, len(a) + 1))


def test_second_load_adds_nothing(spark, scratch):
    src = source("sf0.001")
    path = f"{scratch}/daily"
    first = TB.load_daily(spark, path, cleaned_readings(spark, src), rejects_path=f"{scratch}/rejects")
    again = TB.load_daily(spark, path, cleaned_readings(spark, src))
    assert first.added > 0 and first.rejected > 0
    assert again.added == 0 and again.skipped == first.added
    assert spark.read.parquet(f"{scratch}/rejects").where(F.col("reason").isNull()).count() == 0


def test_cleaning_stays_in_the_jvm_and_rollup_shuffles_once(spark):
    src = source("sf0.001")
    clean = plan_of(P.clean_daily_readings(spark, src))
    assert "Python" not in clean and "ArrowEval" not in clean
    summary = plan_of(P.yearly_summary(spark, src))
    # one shuffle on the grouping keys; a narrow input may add one spread shuffle
    assert summary.count("hashpartitioning(region#") == 1
    assert summary.count("ENSURE_REQUIREMENTS") == 1
    assert "partial_sum" in summary and "partial_count" in summary


def test_stored_tables_register_for_sql(spark):
    from skyledger.plans.stored import stored_tables

    built = stored_tables(spark, source("sf0.001"))
    TB.register_tables(spark, built.daily_path, built.yearly_path, "daily_t", "yearly_t")
    n = spark.sql("SELECT count(*) FROM daily_t").first()[0]
    assert n == stored_daily(spark, source("sf0.001")).count()
    one_year = spark.sql("SELECT count(*) FROM daily_t WHERE year = 2000").first()[0]
    assert one_year == stored_daily(spark, source("sf0.001")).where(F.col("year") == 2000).count()
    assert spark.sql("SELECT count(*) FROM yearly_t").first()[0] == stored_yearly(spark, source("sf0.001")).count()


def test_one_row_per_key_combines_before_the_shuffle(spark):
    from skyledger.operators.keys import keep_lowest_reading

    # one key holds a third of the rows: made-up copies of a single day
    hot = [("1990-01-01-USC1", "USC1", "1990-01-01", str(v % 7), "1", "0", "USC1.txt") for v in range(300)]
    rest = [(f"1990-01-{d:02d}-USC2", "USC2", f"1990-01-{d:02d}", "5", None, "0", "USC2.txt")
            for d in range(1, 29)] * 20
    df = spark.createDataFrame(hot + rest, "w_key string, region string, d string, mx string, mn string, pr string, "
                               "file_name string").select(
        "w_key", "region", F.to_date("d").alias("temperature_recorded_date"),
        F.col("mx").cast("decimal(18,2)").alias("max_temp_in_C"), F.col("mn").cast("decimal(18,2)").alias("min_temp_in_C"),
        F.col("pr").cast("decimal(18,2)").alias("precipitation_CM"), "file_name")
    best = keep_lowest_reading(df)
    assert "partial_min" in plan_of(best)
    got = {r.w_key: r.max_temp_in_C for r in best.collect()}
    assert len(got) == 29 and str(got["1990-01-01-USC1"]) == "0.00"


def test_normals_prune_columns_and_combine_before_the_shuffle(spark):
    from skyledger.plans import tables as T

    src = source("sf0.001")
    normals = plan_of(T.station_normals(spark, src))
    read = normals.split("ReadSchema:")[1].split("\n")[0]
    assert "rowid" not in read and "file_name" not in read and "w_key" not in read
    assert "partial_sum" in normals and "partial_count" in normals
    assert normals.count("ENSURE_REQUIREMENTS") == 1
    departures = plan_of(T.departures_from_normal(spark, src))
    assert "Python" not in departures and "ArrowEval" not in departures
    assert "CartesianProduct" not in departures and "BroadcastNestedLoopJoin" not in departures
    scans = [line for line in departures.splitlines() if line.startswith("(") and "Scan parquet" in line]
    assert len(scans) == 2


def test_an_append_reads_only_the_years_of_its_batch(spark, scratch):
    path, days = f"{scratch}/daily", cleaned_readings(spark, source("sf0.001"))
    TB.load_daily(spark, path, days)
    batch = days.where(F.year("temperature_recorded_date").isin(1990, 1991)).withColumn("year", F.year("temperature_recorded_date"))
    keys = TB.stored_keys(TB.read_daily(spark, path), batch)
    read = {f.split("year=")[1].split("/")[0] for f in keys.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]}
    scan = plan_of(keys).split("PartitionFilters")[1].split("\n")[0]
    assert read == {"1990", "1991"} and "year" in scan and "1990" in scan


def test_a_load_collapses_repeats_by_hashing(spark, scratch, monkeypatch):
    plans = []
    pin = type(spark.range(1)).checkpoint
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda df, eager=True: (plans.append(plan_of(df)), pin(df, eager))[1])
    TB.load_daily(spark, f"{scratch}/daily", cleaned_readings(spark, source("sf0.001")))
    steps = [line for line in plans[0].splitlines() if "Aggregate" in line and line.startswith("(")]
    assert "HashAggregate" in steps[0] and "SortAggregate" not in steps[0]


def test_a_load_moves_its_rows_once(spark):
    batch = cleaned_readings(spark, source("sf0.001")).where("temperature_recorded_date is not null")
    steps = [line for line in plan_of(TB._one_row_per_key(batch, 10_000, None, ())).splitlines() if line.startswith("(")]
    assert sum(" Exchange" in line for line in steps) == 1
    assert "HashAggregate" in next(line for line in steps if "Aggregate" in line)


def test_a_large_load_sorts_its_rows_once_and_hashes_none(spark):
    batch = cleaned_readings(spark, source("sf0.001")).where("temperature_recorded_date is not null")
    small, large = (TB._one_row_per_key(batch, rows, None, ()) for rows in (10_000, 600_000_000))
    steps = [line.split(") ", 1)[1].split(" (")[0].strip() for line in plan_of(large).splitlines() if line.startswith("(")]
    assert "HashAggregate" not in steps and steps.count("Sort") == 1 and steps.count("Exchange") == 1
    assert sorted(large.collect(), key=str) == sorted(small.collect(), key=str)


def test_an_append_leaves_no_second_copy_of_its_rows(spark, scratch, monkeypatch):
    kept = []
    monkeypatch.setattr(TB, "forget", lambda rows: (kept.append(rows.inputFiles()), forget(rows)))
    days = cleaned_readings(spark, source("sf0.001"))
    TB.load_daily(spark, f"{scratch}/daily", days)
    assert TB.append_daily(spark, f"{scratch}/daily", days).added == 0
    assert len(kept) == 2 and not any(os.path.exists(file.removeprefix("file://")) for files in kept for file in files)


def test_cleaning_reads_the_text_of_a_date_once(spark):
    # a reading made up for the test
    raw = spark.createDataFrame([("19960229", "12", "-9999", "0", "A.txt")], RAW_SCHEMA)
    cleaned = clean_daily_readings(raw)
    assert cleaned._jdf.queryExecution().optimizedPlan().toString().count(" as date)") == 1
