"""Expressions for HTTP request log records.

Each message consists of a prefix, a URL and then labelled fields, separated by ``", "``::

    Failed request. URL: https://host/users/ada, Status code: 401, Access: KEY, Remaining: 811
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlsight.functions import record

SUCCESS_PREFIX = "Successful request. URL: "
FAILURE_PREFIX = "Failed request. URL: "

_FIELD_END = r"(?:, |\z)"


def is_successful_request() -> Column:
    """Match records that report a successful request."""
    return record.in_stage() & record.message_starts_with(SUCCESS_PREFIX)


def failed() -> Column:
    """Match records that report a failed request."""
    return record.in_stage() & record.message_starts_with(FAILURE_PREFIX)


def url() -> Column:
    """Extract the request URL: the text between the prefix and the first labelled field."""
    prefix_length = F.when(failed(), len(FAILURE_PREFIX)).otherwise(len(SUCCESS_PREFIX))
    return F.substr(F.substring_index("rest", ", ", 1), prefix_length + 1)


def extract_endpoint(request_url: Column) -> Column:
    """Extract the path segment after ``/repos/owner/name/``, such as ``commits``, or ``''``."""
    return F.regexp_extract(request_url, r"\A(?:[^/?]*/){6}([^/?]*)", 1)


def extract_text_field(label: str) -> Column:
    """Extract the first field with this label; null if it is missing or empty."""
    value = F.regexp_extract("rest", rf"(?s), {label}: (.*?){_FIELD_END}", 1)
    return F.nullif(value, F.lit(""))


def extract_numeric_field(label: str, unit: str = "") -> Column:
    """Parse the first field with this label as an int; null unless 1-9 digits plus the unit."""
    # The value is optional in the pattern so that an invalid field never falls through to a later
    # field with the same label.
    pattern = rf", {label}: (?:(\d{{1,9}}){unit}{_FIELD_END})?"
    return F.nullif(F.regexp_extract("rest", pattern, 1), F.lit("")).cast("int")
