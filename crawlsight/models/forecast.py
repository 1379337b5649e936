"""Forecasts each stage's hourly log volume.

Every method starts from the stage's mean count at that hour of the day. It may smooth these means
over neighbouring hours, which helps when traffic is bursty, and it may scale them by a weekday or
weekend factor. The best method for each stage is selected by leave-one-day-out cross-validation
on the historical data.
"""

from datetime import date
from statistics import mean, median

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlsight.functions import record
from crawlsight.operators.counting import value_counts
from crawlsight.sources import tables
from crawlsight.sources.scratch import materialize

# Pseudo-count that shrinks the weekday/weekend factor towards 1, since small samples are noisy.
_PRIOR_DAYS = 2


def forecast_volume(records: DataFrame, first_day: date, n_days: int) -> DataFrame:
    """Return hourly ``n_forecast`` and ``n_actual`` per stage for ``n_days`` from ``first_day``.

    The forecast uses only earlier records. Window functions run on one row per stage and hour.
    """
    counts = materialize(
        value_counts(records, "retrieval_stage", record.log_date(), record.hour())
    )
    is_history = F.col("log_date") < first_day
    history = counts.where(is_history)
    daily_totals = dict(
        history.groupBy(F.datediff("log_date", F.lit(first_day))).sum("n").collect()
    )
    days = [
        F.struct(
            F.date_add(F.lit(first_day), day_offset).alias("log_date"),
            F.lit(
                _day_type_factor(day_offset, daily_totals, first_day.weekday())
            ).alias("level"),
        )
        for day_offset in [*daily_totals, *range(n_days)]
    ]
    hourly_grid = (
        history.select("retrieval_stage")
        .distinct()
        .select("*", F.inline(F.array(*days)))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .join(counts, ["retrieval_stage", "log_date", "hour"], "left")
        .fillna({"n": 0})
        .withColumn("known", F.when(is_history, F.col("n")))
    )
    hour_start = F.col("log_date").cast("timestamp_ntz") + F.make_dt_interval(
        hours="hour"
    )
    return (
        _with_best_forecast(hourly_grid)
        .where(~is_history)
        .select(
            "retrieval_stage",
            hour_start.alias("hour_start"),
            F.col("n").alias("n_actual"),
            "n_forecast",
        )
    )


def forecast_hourly_traffic(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 3, 5),
    n_days: int = 2,
) -> DataFrame:
    """Return each stage's forecast and actual hourly volume, for two days by default."""
    return forecast_volume(tables.log_records(spark, data_dir), first_day, n_days)


def _day_type_factor(
    day_offset: int, daily_totals: dict[int, int], first_weekday: int
) -> float:
    """Estimate a day's weekday/weekend factor from other days. Offset 0 starts the forecast."""

    def is_weekend(offset: int) -> bool:
        return (first_weekday + offset) % 7 >= 5

    other_totals = {day: n for day, n in daily_totals.items() if day != day_offset}
    same_type = [
        n
        for day, n in other_totals.items()
        if is_weekend(day) == is_weekend(day_offset)
    ]
    if not same_type:
        return 1.0
    ratio = median(same_type) / mean(other_totals.values())
    return (len(same_type) * ratio + _PRIOR_DAYS) / (len(same_type) + _PRIOR_DAYS)


def _with_best_forecast(hourly_grid: DataFrame) -> DataFrame:
    """Add ``n_forecast`` from other days' ``known`` counts, using each stage's best method."""
    observed = F.col("known")
    stage_window = Window.partitionBy("retrieval_stage")
    day_window = Window.partitionBy("retrieval_stage", "log_date").orderBy("hour")
    hour_window = Window.partitionBy("retrieval_stage", "hour")
    n_prev, n_next = (
        F.coalesce(fn(observed).over(day_window), observed) for fn in (F.lag, F.lead)
    )
    n_other_days = F.count(observed).over(hour_window) - observed.isNotNull().cast(
        "int"
    )
    profiles = [
        F.try_divide(
            F.sum(name).over(hour_window) - F.coalesce(name, F.lit(0)), n_other_days
        )
        for name in ("known", "smooth")
    ]
    methods = [*profiles, *(profile * F.col("level") for profile in profiles)]
    candidates = [
        F.struct(
            F.sum(F.abs(F.col("guesses")[method_idx] - observed))
            .over(stage_window)
            .alias("error"),
            F.lit(method_idx).alias("method"),
            F.col("guesses")[method_idx].alias("guess"),
        )
        for method_idx in range(len(methods))
    ]
    return (
        hourly_grid.repartition("retrieval_stage")
        .withColumn("smooth", (n_prev + 2 * observed + n_next) / 4)
        .withColumn("guesses", F.array(*methods))
        .withColumn("n_forecast", F.least(*candidates)["guess"])
    )
