"""Parses raw log lines from the ``line_text`` column of a table or stream into typed records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsight.functions.lines import (
    CLIENT_TAG,
    client_number,
    is_well_formed,
    extract_fields,
    split_line,
    wall_clock_time,
)
from crawlsight.operators.projection import compute_once
from crawlsight.schema import RECORD_FIELDS

MALFORMED_REASONS = ("empty", "malformed")
INVALID_REASONS = ("bad_time", "bad_client")


def inspect_lines(lines: DataFrame, client_tag: str = CLIENT_TAG) -> DataFrame:
    """Add the five text fields, ``logged_at``, ``download_id`` and ``reason`` to every line.

    ``reason`` is the rejection reason, or null for a valid record. Fields that cannot be parsed
    are null.
    """
    text = F.col("line_text")
    parts = F.when(is_well_formed(text, client_tag), split_line(text))
    fields = extract_fields(F.col("pieces"), client_tag)
    parsed = compute_once(
        compute_once(lines, pieces=parts),
        logged_at=wall_clock_time(fields["time_text"]),
        download_id=client_number(fields["id_text"]),
    )
    reason = (
        F.when(text == "", "empty")
        .when(F.col("pieces").isNull(), "malformed")
        .when(F.col("logged_at").isNull(), "bad_time")
        .when(F.col("download_id").isNull(), "bad_client")
    )
    return parsed.withColumns({**fields, "reason": reason}).drop("pieces")


def parse_records(
    lines: DataFrame, client_tag: str = CLIENT_TAG, strict: bool = False
) -> DataFrame:
    """Parse valid lines into records, replacing ``line_text`` with the five typed fields.

    Invalid lines are dropped. With ``strict``, a well-formed line with an invalid timestamp or
    client number fails the job instead.
    """
    reason = F.col("reason")
    is_valid = reason.isNull()
    if strict:
        # Raise from within the filter, because Spark prunes unused columns.
        parse_error = F.raise_error(F.concat_ws(": ", reason, "line_text"))
        is_valid = F.when(reason.isin(*INVALID_REASONS), parse_error).otherwise(
            is_valid
        )
    passthrough_columns = [name for name in lines.columns if name != "line_text"]
    return (
        inspect_lines(lines, client_tag)
        .where(is_valid)
        .select(*passthrough_columns, *RECORD_FIELDS)
    )


def rejected_lines(lines: DataFrame, client_tag: str = CLIENT_TAG) -> DataFrame:
    """Return the raw lines that ``parse_records`` drops, with their rejection ``reason``."""
    inspected = inspect_lines(lines, client_tag)
    return inspected.where(F.col("reason").isNotNull()).select(*lines.columns, "reason")


def records_and_rejects(lines: DataFrame, client_tag: str = CLIENT_TAG) -> DataFrame:
    """Return valid records and rejected lines in a single pass.

    Valid rows have the five typed fields; rejected rows have ``line_text`` and a ``reason``.
    """
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("line_text"))
    inspected = inspect_lines(lines, client_tag).withColumn("line_text", rejected_text)
    return inspected.select(*lines.columns, "reason", *RECORD_FIELDS)
