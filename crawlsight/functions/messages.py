"""Expressions that extract attributes from free-text log messages."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_MARKER = "Access"

# Segments are delimited by "/" or "?". The fourth is "repos" and the next two are owner and name.
# Either the name or a later segment must be non-empty.
_REPO_PATTERN = (
    r"\A[^/?]*[/?][^/?]*[/?][^/?]*[/?]repos[/?]([^/?]*[/?](?=[/?]*[^/?])[^/?]*)"
)
_WORD_WITH_DIGIT_OR_SLASH = r"(?<![^ ])[^ 0-9/]*+[0-9/][^ ]*"
# The only non-ASCII letters whose lowercase form contains an ASCII letter.
_LOWERED_TO_ASCII = ("\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}", "\N{KELVIN SIGN}")


def repo_in(text: Column) -> Column:
    """Extract ``owner/name`` from the repository URL in the text, or ``''`` if there is none.

    Matching is purely positional. The host is not validated, an earlier ``/`` or ``?`` prevents a
    match, and if the URL ends at the name, the text after it is captured too.
    """
    repo = F.replace(F.regexp_extract(text, _REPO_PATTERN, 1), F.lit("?"), F.lit("/"))
    return F.when(text.contains("repos"), repo).otherwise("")


def short_name(repo: Column) -> Column:
    """Return the name part of ``owner/name``, or ``''``."""
    return F.substring_index(repo, "/", -1)


def access_key_in(text: Column, marker: str = KEY_MARKER) -> Column:
    """Extract the last word of the first comma-separated field containing the marker, or null.

    A repository named ``DataAccess`` matches the default marker, so its URL is returned instead of
    the key. Use the marker ``Access:`` to avoid this.
    """
    if "," in marker:
        raise ValueError(f"a marker cannot hold a comma: {marker!r}")
    field = F.regexp_extract(text, rf"(?:\A|,)([^,]*{re.escape(marker)}[^,]*)", 1)
    return F.when(text.contains(marker), F.substring_index(F.rtrim(field), " ", -1))


def words_in(text: Column) -> Column:
    """Return the distinct ASCII alphanumeric tokens in the text, lowercased."""
    for letter in _LOWERED_TO_ASCII:
        text = F.replace(text, F.lit(letter), F.lit(" "))
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"\p{Alnum}+"), 0)
    )


def shape_of(text: Column) -> Column:
    """Build a message template by masking each word containing a digit or slash with ``*``."""
    return F.regexp_replace(text, _WORD_WITH_DIGIT_OR_SLASH, "*")
