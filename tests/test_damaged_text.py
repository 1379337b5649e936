"""Fuzz tests comparing the parsers with pure-Python references on mutated synthetic text."""

import csv
import io
import random
import re
from datetime import datetime

from crawlsight.functions import record
from crawlsight.operators.parsing import parse_records
from crawlsight.operators.projection import api_requests
from crawlsight.sources.raw_files import read_catalog
from tests import samples
from tests.comparing import assert_same_rows

FUZZ_FRAGMENTS = [
    *" ,:/?.+-09T\t\v\0\x85é🌍",
    "",
    "",
    ", ",
    ": ",
    " -- ",
    "Access",
    ", IP: ",
    " ms",
]


def mutate_texts(texts: list[str], count: int) -> list[str]:
    rng, results = random.Random(7), []
    for _ in range(count):
        text = rng.choice(texts)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(FUZZ_FRAGMENTS)
                + text[pos + rng.choice([0, 1, 1, 3]) :]
            )
        results.append(text)
    return results


def plain_record(line: str) -> tuple | None:
    match = re.fullmatch(
        r"(?a)(\S+), (\S+), crawler-([+-]?\d+) -- (\S+): ([^\x85]*)", line
    )
    if not match:
        return None
    level, time, client, stage, rest = match.groups()
    if not re.fullmatch(
        r"(?a)\d{4}-\d\d-\d\dT(?!24)\d\d:\d\d(:\d\d(\.\d{1,9})?)?", time[:-6]
    ):
        return None
    try:
        logged_at = datetime.fromisoformat(time[:-6])
    except ValueError:
        return None
    return (
        (level, logged_at, int(client), stage, rest)
        if abs(int(client)) < 2**31
        else None
    )


def plain_request(rest: str) -> tuple | None:
    prefix_match = re.match(r"(Successful|Failed) request\. URL: ", rest)
    if not prefix_match:
        return None
    url, *fields = rest[prefix_match.end() :].split(", ")

    def get_text(label: str) -> str | None:
        values = (
            field.removeprefix(label) for field in fields if field.startswith(label)
        )
        return next(values, None) or None

    def get_int(label: str, unit: str = "") -> int | None:
        digits = re.fullmatch(f"([0-9]{{1,9}}){unit}", get_text(label) or "")
        return int(digits[1]) if digits else None

    endpoint = "".join(url.split("?")[0].split("/")[6:7])
    keys = [
        field.rstrip(" ").split(" ")[-1]
        for field in rest.split(",")
        if "Access" in field
    ]
    numbers = (
        get_int("Status code: "),
        get_int("Remaining: "),
        get_int("Total: ", " ms"),
    )
    return (
        url,
        endpoint,
        get_text("Access: "),
        get_text("IP: "),
        *numbers,
        next(iter(keys), None),
    )


def test_fuzzed_lines_match_reference_parser(spark):
    events = [samples.event(9_000.25, "a: b", 22), samples.event(0, "", 2**31 - 1)]
    texts = mutate_texts([samples.line(fields) for fields in events], 20_000)
    lines_df = samples.frame(spark, [(text,) for text in texts], "line_text string")
    expected = list(filter(None, map(plain_record, texts)))
    assert 1_000 < len(expected) < 19_000
    assert_same_rows(parse_records(lines_df), expected)


def test_fuzzed_requests_match_reference_parser(spark):
    texts = mutate_texts(
        [samples.success(), samples.failure(remaining=123_456_789)], 20_000
    )
    requests_df = api_requests(
        samples.make_records_df(spark, [samples.event(0, text) for text in texts])
    )
    fields = (
        "url",
        "endpoint",
        "api_key",
        "address",
        "status_code",
        "remaining",
        "latency_ms",
    )
    expected = list(filter(None, map(plain_request, texts)))
    assert_same_rows(requests_df.select(*fields, record.access_key()), expected)


def test_random_text_round_trips_through_csv(spark, tmp_path):
    rng, buffer = random.Random(8), io.StringIO()
    rows = [
        [
            "".join(rng.choices('ab ,"\\\t\0#é', k=rng.randrange(4)))
            for _ in range(n_fields)
        ]
        for n_fields in [2, 9, 11] * 1_000 + [30_000]
    ]
    csv.writer(buffer).writerows([["header"], *rows])
    input_dir = samples.write_text(
        tmp_path / "export.csv", buffer.getvalue().split("\r\n")
    )
    expected = [([value or None for value in row] + [None] * 9)[:9] for row in rows]
    assert_same_rows(read_catalog(spark, input_dir), expected)
