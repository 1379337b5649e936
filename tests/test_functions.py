"""Unit tests for the parsing rules. All malformed lines and access keys are synthetic."""

import re
from datetime import datetime, timedelta
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from crawlsight.functions import clock, lines, messages
from crawlsight.operators.parsing import inspect_lines, parse_records
from crawlsight.operators.projection import api_requests
from tests.samples import HOST, event, frame, make_records_df


def evaluate(spark, column_fn, texts) -> dict:
    df = frame(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def assert_maps(spark, column_fn, expected: dict) -> None:
    assert evaluate(spark, column_fn, expected) == expected


def make_lines_df(spark, *texts: str):
    return frame(spark, [(text,) for text in texts], "line_text string")


def test_wall_clock_time_drops_offset_and_rejects_invalid_timestamps(spark):
    expected = {
        "2024-03-08T10:30:00+05:30": datetime(2024, 3, 8, 10, 30),
        "2024-03-08T10:30+00:00": datetime(2024, 3, 8, 10, 30),
        "2024-03-08T10:30:01.999999999+??:??": datetime(2024, 3, 8, 10, 30, 1, 999_999),
        "2024-03-08T10:30:00+0\N{LINE SEPARATOR}:🌍0": datetime(2024, 3, 8, 10, 30),
        "2024-03-10T02:30:00-08:00": datetime(2024, 3, 10, 2, 30),
        "2024-02-29T00:00:00+00:00": datetime(2024, 2, 29),
        "2023-02-29T00:00:00+00:00": None,
        "2024-03-08T24:00:00+00:00": None,
        "2024-03-08T10:30:60+00:00": None,
        "2024-03-08T10:30:00.+00:00": None,
        "2024-03-08T10:30:00.1234567890+00:00": None,
        "2024-03-08T10:30:23+0000": None,
        "2024-03-08T10:30:23Z": None,
        "2024+00:00": None,
    }
    assert_maps(spark, lines.wall_clock_time, expected)


def test_utc_offset_sign_applies_to_hours_and_minutes(spark):
    expected = {
        "T10:00+05:30": timedelta(hours=5, minutes=30),
        "T10:00-00:45": timedelta(minutes=-45),
        "T10:00+15:00": None,
        "T10:00+01:60": None,
        "Z": None,
    }
    assert_maps(spark, lines.utc_offset, expected)


def test_client_number_accepts_only_32_bit_integers(spark):
    valid = {"007": 7, "+7": 7, "-0": 0, "0" * 30 + "22": 22, "-2147483648": -(2**31)}
    invalid = dict.fromkeys(
        ["2147483648", "", "+", " 7", "7\n", "7.0", "1e1", "٧", None]
    )
    assert_maps(spark, lines.client_number, valid | invalid)


def test_repo_extraction_matches_split_based_reference(spark):
    def extract_repo(text: str) -> str:
        segments = re.split("[/?]", text.rstrip("/?"))
        return (
            "/".join(segments[4:6])
            if len(segments) >= 6 and segments[3] == "repos"
            else ""
        )

    texts = {"".join(parts) for parts in product(["/", "?", "a", "repos"], repeat=8)}
    texts |= {
        "h://x/repos" + "".join(parts)
        for parts in product(["/", "?", "é", ""], repeat=6)
    }
    expected = {text: extract_repo(text) for text in texts}
    assert len(set(expected.values())) > 10
    assert_maps(spark, messages.repo_in, expected)


def test_short_name_strips_owner(spark):
    assert_maps(
        spark, messages.short_name, {"acme/rocket": "rocket", "acme/": "", "": ""}
    )


def test_access_key_is_last_token_of_first_field_containing_marker(spark):
    marker_in_url = f"Failed request. URL: {HOST}/repos/acme/DataAccess, Access: key-b"
    expected = {
        "Failed, Access: key-a , IP: x": "key-a",
        "Failed,Access  key-a\t": "key-a\t",
        "Access": "Access",
        "Failed, access: key-a": None,
        marker_in_url: f"{HOST}/repos/acme/DataAccess",
    }
    assert_maps(spark, messages.access_key_in, expected)
    assert_maps(
        spark,
        lambda text: messages.access_key_in(text, "Access:"),
        {marker_in_url: "key-b"},
    )


def test_tokenizer_extracts_ascii_alphanumeric_words(spark):
    expected = {
        "Sign-in FAILED, failed_2": ["sign", "in", "failed", "2"],
        "İzmir \N{KELVIN SIGN}elvin café": ["zmir", "elvin", "caf"],
        " -- ": [],
    }
    assert_maps(spark, messages.words_in, expected)


def test_shape_masks_whole_words(spark):
    expected = {
        "took 5ms  at a/b,\tok x": "took *  at * x",
        "": "",
        "x" * 50_000: "x" * 50_000,
    }
    assert_maps(spark, messages.shape_of, expected)


def test_catalog_time_rejects_incomplete_or_invalid_timestamps(spark):
    invalid = [
        "2024-03-10",
        "2024-3-10 02:30:00",
        "0000-00-00 00:00:00",
        "2024-03-10 02:30:00 ",
    ]
    expected = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(invalid),
    }
    assert_maps(spark, clock.catalog_time, expected)


def test_request_fields_use_first_occurrence_even_if_invalid(spark):
    url = f"{HOST}/repos/a/b,c/tags?x=/1"
    fields = "Remaining: x, Remaining: 3, IP: , Access: k,1, Total: 07 ms"
    message = f"Failed request. URL: {url}, {fields}"
    (request,) = api_requests(
        make_records_df(spark, [event(0, message), event(0, "Failed")])
    ).collect()
    assert (request.failed, request.url, request.endpoint) == (True, url, "tags")
    assert (request.api_key, request.latency_ms) == ("k,1", 7)
    assert (request.remaining, request.address, request.status_code) == (
        None,
        None,
        None,
    )


def test_rejected_lines_report_first_failure_reason(spark):
    valid_line = "INFO, 2024-03-08T10:00:00+00:00, crawler-1 -- a.rb: "
    expected = {
        valid_line: None,
        "": "empty",
        " ": "malformed",
        valid_line.rstrip(): "malformed",
        f"x {valid_line}": "malformed",
        f"{valid_line}a\N{NEXT LINE}b": "malformed",
        f"{valid_line}a\n": "malformed",
        valid_line.replace("INFO", "IN\vFO"): "malformed",
        valid_line.replace("-08T", "-32T").replace(
            "crawler-1", "crawler-x"
        ): "bad_time",
        valid_line.replace("crawler-1", "crawler-x"): "bad_client",
    }
    inspected_df = inspect_lines(make_lines_df(spark, *expected))
    assert dict(inspected_df.select("line_text", "reason").collect()) == expected


def test_client_tag_is_matched_literally(spark):
    texts = [
        f"INFO, 2024-03-08T10:00+00:00, {tag}5 -- a.rb: hi" for tag in ("é.b(", "éxb(")
    ]
    (record,) = parse_records(make_lines_df(spark, *texts), "é.b(").collect()
    assert record.download_id == 5
    with pytest.raises(ValueError, match="white space"):
        parse_records(make_lines_df(spark), "a b")


def test_strict_parsing_raises_even_for_count_action(spark):
    invalid_line = "INFO, 2024-03-08T10:00:00+00:00, crawler-x -- a.rb: hi"
    assert parse_records(make_lines_df(spark, invalid_line, "noise")).count() == 0
    assert parse_records(make_lines_df(spark, "noise"), strict=True).count() == 0
    with pytest.raises(SparkRuntimeException, match="bad_client: INFO"):
        parse_records(make_lines_df(spark, invalid_line), strict=True).count()
