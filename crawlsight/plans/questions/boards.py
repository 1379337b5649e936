"""Computes all frequency tables for the log profile in a single pass over a table or stream.

A *leaderboard* counts a subset of the records by one attribute. Each record is exploded into one
entry per applicable leaderboard, and a single aggregation counts all entries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsight.functions import record
from crawlsight.functions.record import API_STAGE, WARN_LEVEL


def compute_leaderboards(
    records: DataFrame,
    stage: str = API_STAGE,
    level: str = WARN_LEVEL,
    keys: Sequence[str] = (),
    with_all_repos: bool = False,
) -> DataFrame:
    """Return the count ``n`` per leaderboard (``board``) and entry, grouped by ``keys``.

    Values are stored in ``number`` or ``text`` by type, so ties break in natural sort order. The
    "repos" leaderboard is filtered to ``stage``. ``with_all_repos`` adds "all_repos" and
    "failing_repos", which cover all stages.
    """
    client = F.col("download_id")
    all_stage_entries = (
        _entry("all_repos", F.lit(True), text=F.col("repo")),
        _entry("failing_repos", record.mentions_failure(), text=F.col("repo")),
    )
    entries = F.array(
        _entry("hours", F.lit(True), number=record.hour()),
        _entry("client_requests", record.in_stage(stage), number=client),
        _entry("client_failures", record.is_api_failure(stage), number=client),
        _entry("repos", record.in_stage(stage), text=F.col("repo")),
        _entry("failing_keys", record.is_key_failure(), text=record.access_key()),
        _entry("warnings", record.has_level(level)),
        *(all_stage_entries if with_all_repos else ()),
    )
    exploded = records.withColumn("repo", record.repo()).select(
        *keys, F.inline(entries)
    )
    valid_entries = exploded.where(F.col("board").isNotNull())
    return valid_entries.groupBy(*keys, "board", "number", "text").agg(
        F.count("*").alias("n")
    )


def entry_label() -> Column:
    """Return the entry as a string, or null for count-only entries (warnings, the empty repo)."""
    return F.coalesce(F.col("number").cast("string"), F.nullif("text", F.lit("")))


def _entry(
    board: str,
    condition: Column,
    number: Column | None = None,
    text: Column | None = None,
) -> Column:
    entry = F.struct(
        F.lit(board).alias("board"),
        F.lit(number).cast("int").alias("number"),
        F.lit(text).cast("string").alias("text"),
    )
    return F.when(condition, entry)
