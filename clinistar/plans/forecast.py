"""Forecasting monthly encounter volumes per encounter type.

Model, fitted per type on all months from the first encounter on (months
without encounters count as 0): an ordinary least-squares linear trend on the
month index plus an additive seasonal term, the mean residual of each calendar
month. The forecast for a future month is trend + seasonal, floored at 0.

Everything runs as Spark aggregations and joins: the series grid is
(type x month), and the fit uses ``regr_slope`` / ``regr_intercept``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinistar.session import materialize

FORECAST_SCHEMA = ("encounter_type string, month string, forecast_encounters double, "
                   "trend double, seasonal double")


def _month_index(ts) -> F.Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def _label(t: F.Column) -> F.Column:
    year = F.floor(t / 12).cast("int")
    month = (t - year * 12 + 1).cast("int")
    return F.date_format(F.make_date(year, month, F.lit(1)), "yyyy-MM")


def monthly_volumes(encounters: DataFrame) -> DataFrame:
    """Encounters per type and month index (year * 12 + month - 1)."""
    return (encounters.where(F.col("start_date").isNotNull())
            .groupBy(F.col("type").alias("encounter_type"),
                     _month_index(F.col("start_date")).alias("t"))
            .agg(F.count("*").cast("double").alias("n")))


def forecast_volumes(encounters: DataFrame, horizon: int = 12, end: str | None = None) -> DataFrame:
    """Forecast encounters per type for ``horizon`` months.

    ``end`` is the day the history ends before, the first of a month; later dates are
    left out as errors. Without it, history ends with the latest encounter."""
    # The monthly counts are small (types x months) and read five times below.
    if end is not None:
        encounters = encounters.where(F.col("start_date") < F.lit(end).cast("timestamp_ntz"))
    volumes = materialize(monthly_volumes(encounters))
    first, last = volumes.agg(F.min("t"), F.max("t")).first()
    spark = encounters.sparkSession
    if first is None:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    if end is not None:
        year, month = map(int, end.split("-")[:2])
        last = year * 12 + month - 2
    key = "encounter_type"  # a NULL type is a series of its own: joins are null-safe
    types = volumes.select(key).distinct()

    grid = types.select(key, F.explode(F.sequence(F.lit(first), F.lit(last))).alias("t")).alias("g")
    counted = volumes.alias("v")
    hist = (grid.join(counted, [F.col(f"g.{key}").eqNullSafe(F.col(f"v.{key}")), F.col("g.t") == F.col("v.t")], "left")
            .select(F.col(f"g.{key}").alias(key), F.col("g.t").alias("t"),
                    F.coalesce(F.col("v.n"), F.lit(0.0)).alias("n")))
    # Least squares from sums of whole numbers: these are exact, so the order of rows changes no digit.
    x = (F.col("t") - first).cast("double")
    spread = F.count("*") * F.sum(x * x) - F.sum(x) * F.sum(x)
    slope = F.try_divide(F.count("*") * F.sum(x * F.col("n")) - F.sum(x) * F.sum("n"), spread)
    fit = hist.groupBy(key).agg(F.coalesce(slope, F.lit(0.0)).alias("slope"), F.avg("t").alias("middle"),
                                F.avg("n").alias("mean")).alias("f")
    trend = F.col("mean") + F.col("slope") * (F.col("t") - F.col("middle"))
    h = (hist.groupBy(key, F.pmod(F.col("t"), F.lit(12)).alias("moy"))
         .agg(F.avg("t").alias("t"), F.avg("n").alias("n"))).alias("h")
    seasonal = (h.join(fit, F.col(f"h.{key}").eqNullSafe(F.col(f"f.{key}")))
                .select(F.col(f"h.{key}").alias(key), "moy", (F.col("h.n") - trend).alias("seasonal"))).alias("s")
    future = types.select(key, F.explode(F.sequence(F.lit(last + 1), F.lit(last + horizon))).alias("t")).alias("u")
    ahead = (future.join(fit, F.col(f"u.{key}").eqNullSafe(F.col(f"f.{key}")))
             .select(F.col(f"u.{key}").alias(key), F.col("u.t").alias("t"), "slope", "middle", "mean")
             .withColumn("moy", F.pmod(F.col("t"), F.lit(12)))
             .withColumn("trend", trend)).alias("a")
    out = ahead.join(seasonal, [F.col(f"a.{key}").eqNullSafe(F.col(f"s.{key}")),
                                F.col("a.moy") == F.col("s.moy")], "left")
    season = F.coalesce(F.col("s.seasonal"), F.lit(0.0))
    return out.select(F.col(f"a.{key}").alias("encounter_type"), _label(F.col("a.t")).alias("month"),
                      F.greatest(F.lit(0.0), F.col("a.trend") + season).alias("forecast_encounters"),
                      F.col("a.trend").alias("trend"), season.alias("seasonal"))
