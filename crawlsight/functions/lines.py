"""Expressions that parse raw log lines of the form ``LEVEL, TIME, <tag>ID -- STAGE: REST``."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

CLIENT_TAG = "crawler-"

# A local ISO timestamp, with optional seconds and fraction, followed by a six-character offset.
_TIME_PATTERN = r"(?s)\A(\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d{1,9})?)?).{6}\z"
_OFFSET_PATTERN = r"\A[+-](?:0\d|1[0-4]):[0-5]\d\z"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"


def is_well_formed(line: Column, client_tag: str = CLIENT_TAG) -> Column:
    """Check whether a line matches the log format. Timestamp and client ID are not validated."""
    if re.search(r"\s", client_tag):
        raise ValueError(f"a client tag cannot hold white space: {client_tag!r}")
    return line.rlike(rf"\A\S+, \S+, {re.escape(client_tag)}\S+ -- \S+: .*\z")


def split_line(line: Column) -> Column:
    """Split a well-formed line on its first five spaces, none of which falls inside a field."""
    return F.split(line, " ", 6)


def extract_fields(parts: Column, client_tag: str = CLIENT_TAG) -> dict[str, Column]:
    """Extract the five string fields from the output of ``split_line``, keyed by name."""
    return {
        "debug_level": _drop_last_character(parts[0]),
        "time_text": _drop_last_character(parts[1]),
        "id_text": F.substr(parts[2], F.lit(len(client_tag) + 1)),
        "retrieval_stage": _drop_last_character(parts[4]),
        "rest": parts[5],
    }


def wall_clock_time(time_text: Column) -> Column:
    """Parse the local timestamp; null if invalid. The offset is neither validated nor applied."""
    return F.regexp_extract(time_text, _TIME_PATTERN, 1).try_cast("timestamp_ntz")


def utc_offset(time_text: Column) -> Column:
    """Parse the trailing ``+HH:MM`` or ``-HH:MM`` as an interval; null if missing or invalid."""
    offset = F.right(time_text, F.lit(6))
    return F.when(
        offset.rlike(_OFFSET_PATTERN), offset.try_cast("interval hour to minute")
    )


def client_number(id_text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer; null for any other input."""
    return F.when(id_text.rlike(_INTEGER_PATTERN), id_text.try_cast("int"))


def _drop_last_character(text: Column) -> Column:
    return F.left(text, F.length(text) - 1)
