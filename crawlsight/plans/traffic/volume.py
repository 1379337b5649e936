"""Log volume by date, hour, stage and level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsight.functions import clock, record
from crawlsight.functions.aggregates import sum_columns
from crawlsight.functions.lines import CLIENT_TAG, utc_offset
from crawlsight.operators.parsing import inspect_lines
from crawlsight.operators.projection import compute_once
from crawlsight.sources import tables
from crawlsight.sources.scratch import materialize


def roll_up_volume(records: DataFrame) -> DataFrame:
    """Roll up record and client counts from date, stage and level (``depth`` 3) to depth 0."""
    group_cols = ["log_date", "retrieval_stage", "debug_level"]
    per_client = records.groupBy(record.log_date(), *group_cols[1:], "download_id").agg(
        F.count("*").alias("n_records")
    )
    depth = (len(group_cols) - F.bit_count(F.grouping_id())).alias("depth")
    rollup = per_client.rollup(*group_cols).agg(
        depth,
        *sum_columns("n_records"),
        F.count_distinct("download_id").alias("n_clients")
    )
    return rollup.where(F.col("n_records") > 0).select(
        "depth", *group_cols, "n_records", "n_clients"
    )


def utc_hourly_series(lines: DataFrame, client_tag: str = CLIENT_TAG) -> DataFrame:
    """Count records, API failures and clients per UTC hour, filling gaps with zeros.

    Reads raw lines because loading drops the UTC offsets. Records without an offset are excluded.
    """
    records = inspect_lines(lines, client_tag).where(F.col("reason").isNull())
    utc_records = compute_once(
        records, utc=F.col("logged_at") - utc_offset(F.col("time_text"))
    )
    counts = materialize(
        utc_records.groupBy(
            clock.period_start("utc", clock.HOUR).alias("hour_utc")
        ).agg(
            F.count("*").alias("n_records"),
            F.count_if(record.is_api_failure()).alias("n_failed"),
            F.count_distinct("download_id").alias("n_clients"),
        )
    )
    return (
        _generate_hour_range(counts, "hour_utc")
        .join(counts, "hour_utc", "left")
        .fillna(0)
    )


def level_stage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log volume by date, stage and level, with subtotals and a grand total."""
    return roll_up_volume(tables.log_records(spark, data_dir))


def hourly_traffic_utc(
    spark: SparkSession, data_dir: str, client_tag: str = CLIENT_TAG
) -> DataFrame:
    """Return raw log activity as a gap-filled hourly time series in UTC."""
    return utc_hourly_series(tables.log_lines(spark, data_dir), client_tag)


def _generate_hour_range(df: DataFrame, column: str) -> DataFrame:
    """Generate every hour from a column's minimum to its maximum, parallelized by day."""
    span = clock.interval_seconds(F.max(column) - F.min(column))
    bounds = df.agg(F.min(column).alias("first"), span.alias("span"))
    days = bounds.withColumn(
        "day", F.explode(F.sequence(F.lit(0), "span", F.lit(clock.DAY)))
    )
    days = days.repartition(df.sparkSession.sparkContext.defaultParallelism, "day")
    day_end = F.least("span", F.col("day") + clock.DAY - 1)
    hours = days.withColumn(
        "elapsed", F.explode(F.sequence("day", day_end, F.lit(clock.HOUR)))
    )
    return hours.select(
        (F.col("first") + clock.seconds(F.col("elapsed"))).alias(column)
    )
