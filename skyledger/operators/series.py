"""Time series of each station: unbroken daily series, dry spells and temperature trends.

All take the stored daily table, which has one row per station and date. So
a window over one station holds its days and no more, however often its
readings were sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.readings import half_away_quotient, hundredths, hundredths_to_decimal
from skyledger.operators.keys import by_station

DAY = "temperature_recorded_date"
DAYS_PER_DECADE = 3652.5


def dry_spells(daily: DataFrame) -> DataFrame:
    """Every longest run of consecutive days with exactly no precipitation, per station.

    ``open_start`` and ``open_end`` tell that the precipitation of the day
    before or after the spell is unknown, so it may have lasted longer.
    """
    days = Window.partitionBy("region").orderBy(DAY)

    def unknown(neighbour, step: int) -> Column:
        known = (neighbour(DAY).over(days) == F.date_add(DAY, step)) & neighbour("precipitation_CM").over(days).isNotNull()
        return ~F.coalesce(known, F.lit(False))

    marked = by_station(daily).select("region", DAY, "precipitation_CM", unknown(F.lag, -1).alias("before"), unknown(F.lead, 1).alias("after"))
    dry = marked.where("precipitation_CM = 0")
    # within a run of days, date and row number grow alike
    run = F.date_sub(DAY, F.row_number().over(days)).alias("run")
    return dry.select("region", DAY, "before", "after", run).groupBy("region", "run").agg(
        F.min(DAY).alias("start_date"), F.max(DAY).alias("end_date"), F.count("*").alias("n_days"),
        F.min_by("before", DAY).alias("open_start"), F.max_by("after", DAY).alias("open_end")).drop("run")


def complete_daily_series(daily: DataFrame) -> DataFrame:
    """One row per station and calendar day from its first to its last stored date.

    A missing high or low lies on the straight line between the nearest
    earlier and later readings of its kind, rounded half away from zero, and
    is marked as estimated; without a reading on either side it stays NULL.
    Precipitation is never estimated. The nearest readings are found on the
    stored rows, before days are filled in.
    """
    forward = Window.partitionBy("region").orderBy(DAY)
    so_far = forward.rowsBetween(Window.unboundedPreceding, 0)
    # backwards in time, so that the frame only grows
    ahead = Window.partitionBy("region").orderBy(F.desc(DAY)).rowsBetween(Window.unboundedPreceding, -1)
    kinds = {"max": "max_temp_in_C", "min": "min_temp_in_C"}
    near = {}
    for kind, measure in kinds.items():
        reading = F.when(F.col(measure).isNotNull(), F.struct(F.col(DAY).alias("day"), hundredths(measure).alias("value")))
        near[f"{kind}_a"] = F.last(reading, ignorenulls=True).over(so_far)
        near[f"{kind}_b"] = F.last(reading, ignorenulls=True).over(ahead)
    until = F.coalesce(F.date_sub(F.lead(DAY).over(forward), 1), F.col(DAY))
    filled = by_station(daily).withColumns({**near, "until": until}).withColumn("day", F.explode(F.sequence(DAY, "until")))
    stored = F.col("day") == F.col(DAY)

    def value(kind: str, measure: str) -> Column:
        a, b = F.col(f"{kind}_a"), F.col(f"{kind}_b")
        length, passed = (F.datediff(end, a["day"]).cast("long") for end in (b["day"], F.col("day")))
        between = half_away_quotient(a["value"] * length + (b["value"] - a["value"]) * passed, length)
        return F.when(stored & F.col(measure).isNotNull(), F.col(measure)).otherwise(hundredths_to_decimal(between))

    values = filled.select(
        "region", F.col("day").alias(DAY), *(value(*k).alias(k[1]) for k in kinds.items()),
        F.when(stored, F.col("precipitation_CM")).alias("precipitation_CM"),
        *((stored & F.col(measure).isNotNull()).alias(f"{kind}_read") for kind, measure in kinds.items()))
    estimated = (((~F.col(f"{kind}_read")) & F.col(measure).isNotNull()).alias(f"{kind}_estimated") for kind, measure in kinds.items())
    return values.select("region", DAY, *kinds.values(), "precipitation_CM", *estimated)


def temperature_trends(daily: DataFrame) -> DataFrame:
    """Per station, the change of daily highs and lows in degrees a decade.

    The slope of the least-squares line through each reading's departure from
    its station's mean of that calendar month, so that seasons and partly
    covered years don't pass for a trend; NULL with fewer than two readings.
    Departures needn't be built: within a month they vary with the date as
    the readings do, so the months' covariances add up to the station's.
    """
    # whole numbers, so that nothing is lost where large sums nearly cancel out
    date = F.unix_date(DAY).cast("decimal(12,0)")
    months, stations = [], []
    for name, measure in (("high", "max_temp_in_C"), ("low", "min_temp_in_C")):
        x = F.when(F.col(measure).isNotNull(), date)
        y = (F.col(measure) * 100).cast("decimal(18,0)")
        n, sum_x = F.count(measure), F.sum(x)
        apart = n * F.sum(x * y) - sum_x * F.sum(y)
        months += [n.alias(f"n_{name}"), sum_x.alias(f"x_{name}"), F.sum(x * x).alias(f"xx_{name}"), (apart.cast("double") / n).alias(f"xy_{name}")]
        count, total = F.sum(f"n_{name}"), F.sum(f"x_{name}")
        spread = (count * F.sum(f"xx_{name}") - total * total).cast("double") / count
        slope = F.when(count >= 2, F.sum(f"xy_{name}") / spread * (DAYS_PER_DECADE / 100))
        stations += [count.alias(f"n_{name}"), slope.alias(f"{name}_trend")]
    return daily.groupBy("region", F.month(DAY).alias("month")).agg(*months).groupBy("region").agg(*stations)
