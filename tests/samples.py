"""Builders for small test inputs. All log lines, keys and addresses are synthetic."""

import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from crawlsight import schema
from crawlsight.functions.record import API_STAGE

HOST = "https://api.example.com"
CSV_HEADER = ",".join(schema.CATALOG_FIELDS)

# Two hours before daylight saving time starts in the test session's time zone.
START = datetime(2024, 3, 10)

_SCHEMAS = {
    "log_lines": schema.LOG_LINES,
    "trial_lines": schema.LOG_LINES,
    "log_records": schema.LOG_RECORDS,
    "repo_catalog": schema.REPO_CATALOG,
    "catalog_lines": schema.CATALOG_LINES,
    "lookup_requests": schema.LOOKUP_REQUESTS,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def success(
    repo: str = "acme/rocket", endpoint: str = "tags", remaining=40, ms=95
) -> str:
    url = f"{HOST}/repos/{repo}/{endpoint}"
    return f"Successful request. URL: {url}, Remaining: {remaining}, Total: {ms} ms"


def failure(
    repo: str = "acme/rocket",
    endpoint: str = "tags",
    remaining=40,
    status=404,
    key="key-a",
) -> str:
    return (
        f"Failed request. URL: {HOST}/repos/{repo}/{endpoint}, Status code: {status}, "
        f"Status: Refused, Access: {key}, IP: 192.0.2.{len(repo)}, Remaining: {remaining}"
    )


def event(
    seconds: float, message: str, client: int = 1, stage=API_STAGE, level="INFO"
) -> tuple:
    """Return a log record as ``(level, timestamp, client, stage, message)``."""
    return level, at(seconds), client, stage, message


def line(fields: tuple, utc_offset: str = "+00:00") -> str:
    """Format an ``event`` tuple as a raw log line."""
    level, timestamp, client, stage, message = fields
    return f"{level}, {timestamp.isoformat()}{utc_offset}, crawler-{client} -- {stage}: {message}"


def with_row_ids(rows: Iterable[tuple], start: int = 1) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows, start)]


def arrow_table(rows: Iterable[tuple], schema_ddl: str) -> pa.Table:
    fields = [column.split() for column in schema_ddl.split(",")]
    names = [name for name, _ in fields]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema_ddl), schema_ddl)


def make_records_df(spark: SparkSession, events: Iterable[tuple]) -> DataFrame:
    return frame(spark, with_row_ids(events), schema.LOG_RECORDS)


def write_text(path: Path, lines: Iterable[str]) -> str:
    """Write a text file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{text}\n" for text in lines), encoding="utf-8")
    return str(path.parent)


def write_tables(data_dir: Path, **rows: list[tuple]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema_ddl in _SCHEMAS.items():
        pq.write_table(
            arrow_table(rows.get(name, []), schema_ddl), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Build small tables with ties, boundary times, hot keys, duplicates and malformed text."""
    rng = random.Random(seed)
    events = _edge_case_events(rng, 900)
    events += [
        ("WARN", timestamp, -(2**31), API_STAGE, failure())
        for timestamp in _EXTREME_TIMESTAMPS
    ] * 5
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-5_000, 2**40), len(events))]
    return {
        "log_records": [(row_id, *fields) for row_id, fields in zip(ids, events)],
        "log_lines": _edge_case_lines(rng),
        "repo_catalog": _edge_case_entries(rng) * 2 + [(None,) * 9],
        "catalog_lines": _edge_case_export(rng),
        "lookup_requests": with_row_ids(_LOOKUPS * 2),
        "trial_lines": _edge_case_lines(rng)[::7],
    }


_EXTREME_TIMESTAMPS = [
    datetime(1582, 10, 10),
    datetime(1969, 12, 31, 23, 57),
    datetime(9999, 12, 30),
]
_REPOS = ["acme/rocket"] * 6 + [
    "zen/rocket",
    "acme/anvil",
    "ACME/Anvil",
    "acme/DataAccess",
    "acme/FailedBuilds",
    "acme/a,b",
    "acme/",
    "émile/Ａ",
    "émile/𝒜",
    "solo/unlisted",
]
_EDGE_CASE_MESSAGES = [
    "",
    "ok",
    "Fail",
    "Failed",
    " Failed handshake, Access: key-b",
    "Failed to renew,Access  key-c , giving up",
    "Failed, Access: key-d ",
    "Access",
    f"Retry after Failed call to {HOST}/repos/acme/anvil/issues",
    f"Listing {HOST}/repos/acme/",
    f"Attempt 1/3 for {HOST}/repos/acme/rocket/tags",
    "a?b?c?repos?acme?rocket??",
    "Successful request. URL: ",
    f"Successful request. URL: {HOST}/repos/acme/rocket, Remaining: 37",
    f"Successful request. URL: {HOST}/users/acme?a=/b/c/d, Remaining: x, Remaining: 0, Total: 7",
    f"Failed request. URL: {HOST}/users/acme, Status code: 1234567890, Access: , IP: , Access: k",
    "5 \N{KELVIN SIGN}elvin in İzmir,\tcafé  au lait",
]
_MALFORMED_LINES = [
    "",
    "   ",
    "\tfrom lib/one.rb:1",
    "\tfrom lib/two.rb:2",
    "\t",
    "x INFO, 2024-03-10T02:30:00+00:00, crawler-1 -- store.rb: leading junk",
    "INFO, 2024-03-10T02:30:00+00:00, spider-1 -- store.rb: foreign tag",
    "INFO, 2024-03-10T02:30:00+00:00, crawler-1 -- store.rb:",
    "INFO, 2024-03-10T02:30:00+00:00, crawler-1 -- store.rb: two\N{LINE SEPARATOR}lines",
    "INFO, 2024-03-10T02:30+00:00, crawler-+0022 -- store.rb: a: b -- c, d",
    "a,, 2024-03-10T02:30:00.123456789-03:30, crawler--7 -- b:: ",
]
_INVALID_LINES = [
    "INFO, 2024-02-30T10:00:00+00:00, crawler-1 -- store.rb: no such day",
    "INFO, 2024-03-10T10:00:00Z, crawler-x -- store.rb: both bad",
    "INFO, 2024-03-10T10:00:00+00:00, crawler-2147483648 -- store.rb: too large",
]
_LOOKUPS = [
    *(
        ("download_id", value)
        for value in ("22", "+022", " 22", "-7", "9", "1e1", "", None)
    ),
    *(("repo", value) for value in ("acme/rocket", "", "acme/", "ACME/ROCKET", None)),
    *(("debug_level", value) for value in ("WARN", "warn", "WARN ")),
    ("retrieval_stage", API_STAGE),
    *(
        ("words", value)
        for value in ("failed", "FAILED  acme/rocket failed", "rock", "ok ok")
    ),
    *(
        ("words", value)
        for value in ("kelvin", "elvin zmir caf", "failed nowhere", " -- ", None)
    ),
    ("owner", "acme"),
    (None, "22"),
]


def _edge_case_events(rng: random.Random, count: int) -> list[tuple]:
    events = []
    for _ in range(count):
        day = rng.choice([-14, -13, -6, -5, 0, 0, 0, 0, 1])
        seconds = day * 86_400 + rng.randrange(-10, 40) * rng.choice([60, 300])
        repo = rng.choice(_REPOS)
        endpoint = rng.choice(["tags", "tags", "pulls/1?page=2"])
        client = rng.choice([22, 22, 22, 1, 10, -7, 2**31 - 1])
        remaining = rng.choice([0, 0, 9])
        key = f"key-{(client + rng.randrange(2)) % 9}"
        failure_msg = failure(
            repo, endpoint, remaining, rng.choice([401, 403, 404, 503]), key
        )
        success_msg = success(
            repo, endpoint, remaining, rng.choice([0, 5, 5, 80, 999_999_999])
        )
        message = rng.choices(
            [success_msg, failure_msg, rng.choice(_EDGE_CASE_MESSAGES)], [4, 1, 2]
        )[0]
        events.append(
            event(
                seconds + rng.choice([0, 0, 0, 0.000001, -0.5]),
                failure_msg if client == 10 else message,
                client,
                rng.choice([API_STAGE] * 6 + ["store.rb", "API_client.rb"]),
                rng.choice(["INFO", "DEBUG", "WARN", "warn", "ERROR", "FATAL"]),
            )
        )
    events += [event(600, success(), 22)] * (count // 3) + [event(0, failure(), 22)] * (
        count // 9
    )
    rng.shuffle(events)
    return events


def _edge_case_lines(rng: random.Random) -> list[tuple]:
    utc_offsets = ["+00:00", "+05:30", "-00:45", "+14:59", "+15:00", "+??:??"]
    texts = [
        line(fields, rng.choice(utc_offsets)) for fields in _edge_case_events(rng, 450)
    ]
    files = ["hot.log"] * 4 + ["007", "a b+c%20=é/*.log", "_hidden", ""]
    rows = [(rng.choice(files), text) for text in texts + _MALFORMED_LINES * 12]
    rows += [("007", text) for text in _INVALID_LINES] + [("blank.log", "")]
    rng.shuffle(rows)
    return [(index * 7_001 - 50_000, *row) for index, row in enumerate(rows)]


def _edge_case_entries(rng: random.Random) -> list[tuple]:
    timestamps = [
        "2024-02-01 00:00:00",
        "2024-03-10 00:10:00",
        "2024-03-10 02:30:00",
        "2024-03-10",
        "0000-00-00 00:00:00",
        "2024-02-30 00:00:00",
        None,
    ]
    chain = [(str(repo_id), str(repo_id - 1)) for repo_id in range(101, 125)]
    cycles = [("7", "7"), ("8", "9"), ("9", "8"), ("10", "9")]
    edge_cases = [
        ("1", None),
        ("01", "1"),
        ("2", "1"),
        ("2", "10"),
        ("x", "gone"),
        (None, "1"),
    ]
    entries = []
    for repo_id, parent_id in chain + cycles + edge_cases * 3:
        repo = rng.choice(_REPOS[:-1] + ["idle/never"])
        url = f"{HOST}/repos/{repo}"
        name = repo.split("/")[1]
        entries.append(
            (
                repo_id,
                rng.choice([url] * 6 + [None, url + "/"]),
                "5",
                rng.choice([name] * 6 + [None, f" {name}"]),
                rng.choice(["Go", "go", None, 'C, "sharp"', "back\\slash"]),
                rng.choice(timestamps),
                parent_id,
                rng.choice(["0", "1", "1", "yes", None]),
                rng.choice(timestamps),
            )
        )
    return entries


def _edge_case_export(rng: random.Random) -> list[tuple]:
    def format_csv_field(value: str | None) -> str:
        if value is None:
            return rng.choice(["", '""'])
        needs_quotes = "," in value or '"' in value or rng.random() < 0.2
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    texts = [
        ",".join(map(format_csv_field, entry)) for entry in _edge_case_entries(rng)
    ]
    texts += [
        "",
        "  ",
        "\t",
        CSV_HEADER,
        "#77,short",
        ",,,",
        "78,a,b,c,d,e,f,g,h,extra,fields",
    ]
    rng.shuffle(texts)
    leading_rows = [
        ("a.csv", " "),
        ("a.csv", CSV_HEADER),
        ("b.csv", "1,taken for the header"),
    ]
    rows = [*leading_rows, ("header.csv", CSV_HEADER), ("blank.csv", "")]
    return with_row_ids(
        rows + [(rng.choice(["a.csv", "b.csv"]), text) for text in texts]
    )
