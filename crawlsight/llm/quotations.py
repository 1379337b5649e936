"""Converts discussions with quoted replies into chat transcripts in reply order.

Lines starting with ``>`` are quoted, and each marker adds one nesting level. Both quoted and
unquoted text are split into *passages* (lines and sentences), so partial or rewrapped quotations
still match. Each passage is joined to the earliest message in the same conversation that contains
it unquoted, using a hash of its lowercased letters and digits as the join key.

Text is parsed before any shuffle and materialised in scratch space. Replies and threads are
resolved using only ids and hashes, so text is shuffled only once its transcript position is known.

Input rows have ``conv_id``, ``turn``, ``role`` and ``text`` columns and are deduplicated. Null text
is treated as empty, a null role becomes ``unknown``, null turns sort first, and rows with a null
``conv_id`` form one conversation. Ties on turn are broken by content hash. Other columns are
ignored, and empty input produces empty output. No stage collects an entire conversation.
"""

import re
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsight.llm.frames import salted_lookup, stored
from crawlsight.operators.graphs import find_roots
from crawlsight.operators.ordered import previous_value

_QUOTE_MARKS = re.compile(r"(?:[ \t]{0,3}>)*")
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|said|schrieb|écrit|escribió)\b[^.!?]*:\s*$"
)
_SENTENCE_END = re.compile(r"[.!?。！？](?:\s|(?<![.!?]))")
_NON_WORD = re.compile(r"\W")
_PASSAGES_TYPE = pa.list_(
    pa.struct({"hash": pa.int64(), "level": pa.int32(), "size": pa.int32()})
)


def link_replies(messages: DataFrame) -> DataFrame:
    """Return each ``message`` with its ``parent``, ``role``, unquoted ``text`` and ``quote_level``.

    A message is identified by a struct of ``conv_id``, ``turn`` and a hash. Its parent is the
    earlier message it quotes at the lowest nesting level, with ties broken by the most quoted text
    and then the latest message. If no quotation matches, ``quote_level`` is null and the parent
    falls back to the previous message.
    """
    parsed = _parse_messages(messages)
    texts = parsed.select("message.row", "role", "text")
    linked = stored(_links(parsed)).join(texts, "row")
    key_cols = (
        F.col(name).dropFields("row").alias(name) for name in ("message", "parent")
    )
    return linked.select(*key_cols, "role", "text", "quote_level")


def build_transcripts(messages: DataFrame, messages_per_part: int = 256) -> DataFrame:
    """Return one row per thread part, with its ``turns`` and chat-formatted ``text``.

    A thread follows the first reply to each message. Any later reply starts a new thread with the
    parent's turn in ``branches_from``, so every message appears exactly once. Threads are
    identified by ``first_turn``, and long ones are split into multiple parts. ``n_quoting`` counts
    the messages whose parent was resolved from a quotation.
    """
    parsed = _parse_messages(messages)
    rendered = F.format_string("<|%s|>\n%s\n<|end|>", "role", "text").alias("text")
    texts = parsed.select("message.row", "message.conv_id", "message.turn", rendered)
    part = F.floor(F.col("depth") / messages_per_part).alias("part")
    is_part_start = F.col("depth") % messages_per_part == 0
    return (
        texts.join(_places(stored(_links(parsed))), "row")
        .groupBy("conv_id", "first_turn", "root", part)
        .agg(
            F.max(F.when(is_part_start, F.col("parent_turn"))).alias("branches_from"),
            F.count("quote_level").alias("n_quoting"),
            F.sort_array(F.collect_list(F.struct("depth", "turn", "text"))).alias(
                "all"
            ),
        )
        .select(
            "conv_id",
            "first_turn",
            "part",
            "branches_from",
            "n_quoting",
            F.col("all.turn").alias("turns"),
            F.array_join("all.text", "\n").alias("text"),
        )
    )


def split_quotations(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    """Return a message's unquoted text and the (hash, quote level, size) of each distinct passage.

    Attribution lines such as "Ann wrote:" are removed along with the quotation they introduce.
    Fenced code is treated as unquoted text.
    """
    lines, in_code = [], False
    for line in text.split("\n"):
        quote_prefix = "" if in_code else _QUOTE_MARKS.match(line)[0]
        level = quote_prefix.count(">")
        in_code ^= line.lstrip().startswith("```") and line.count("```") == 1
        if lines and level > lines[-1][0]:
            while lines and not lines[-1][1].strip():
                lines.pop()
            if lines and level > lines[-1][0] and _ATTRIBUTION.search(lines[-1][1]):
                lines.pop()
        lines.append((level, line[len(quote_prefix) :]))

    passages = {}
    for level, group in groupby(lines, lambda line: line[0]):
        casefolded_lines = [line.casefold() for _, line in group]
        for passage in (
            *casefolded_lines,
            *_SENTENCE_END.split(" ".join(casefolded_lines)),
        ):
            if cleaned := _NON_WORD.sub("", passage.replace(" ", "")):
                passages[
                    xxhash.xxh3_64_intdigest(cleaned.encode()) - 2**63, level
                ] = len(cleaned)
    unquoted_text = "\n".join(line for level, line in lines if not level)
    return unquoted_text.strip("\r\n"), [(*key, size) for key, size in passages.items()]


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse messages into ``role``, unquoted ``text`` and ``passages``, with unique ``row`` ids."""
    role = F.coalesce(F.col("role").cast("string"), F.lit("unknown"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    row_id = F.monotonically_increasing_id().alias("row")
    message = F.struct("conv_id", "turn", F.xxhash64(role, text).alias("hash"), row_id)

    @F.arrow_udf(
        "struct<text: string, passages: array<struct<hash: long, level: int, size: int>>>"
    )
    def parse_quotations(texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"text": pa.string(), "passages": _PASSAGES_TYPE})
        return pa.array(map(split_quotations, texts.to_numpy(False)), result_type)

    parsed = messages.select(message, role, parse_quotations(text)).toDF(
        "message", "role", "own"
    )
    return stored(parsed.select("message", "role", "own.*"))


def _links(parsed: DataFrame) -> DataFrame:
    """Return reply links as ``row``, ``message``, ``parent`` and ``quote_level``.

    Messages are deduplicated, keeping the first row.
    """
    grouped = parsed.select("message.*").groupBy("conv_id", "turn", "hash")
    ordered = grouped.agg(F.min("row").alias("row")).select(
        F.struct("conv_id").alias("conversation"), F.struct("*").alias("message")
    )
    ordered = previous_value(
        ordered, ["conversation"], ["message"], F.col("message"), "previous"
    )
    return (
        ordered.withColumn("row", F.col("message.row"))
        .join(_find_quoted_sources(parsed), "row", "left")
        .select(
            "row",
            "message",
            F.coalesce("source", "previous").alias("parent"),
            "quote_level",
        )
    )


def _find_quoted_sources(parsed: DataFrame) -> DataFrame:
    """Return the best ``source`` and quote level for each ``row`` that quotes earlier messages."""
    passages = parsed.select("message", F.inline("passages"))
    passages = passages.withColumn("passage", F.struct("message.conv_id", "hash"))
    sources = (
        passages.where("level = 0")
        .groupBy("passage")
        .agg(F.min("message").alias("source"))
    )
    best_match = F.max(F.struct(-F.col("level"), "size", "source", "level"))
    return (
        salted_lookup(passages.where("level > 0"), sources, ["passage"], "message")
        .where("source < message")
        .groupBy("message.row", "source", "level")
        .agg(F.sum("size").alias("size"))
        .groupBy("row")
        .agg(
            best_match["source"].alias("source"),
            best_match["level"].alias("quote_level"),
        )
    )


def _places(links: DataFrame) -> DataFrame:
    """Return the thread ``root``, ``first_turn`` and in-thread ``depth`` for each ``row``."""
    replies = links.groupBy(F.col("parent.row").alias("parent"))
    first_replies = replies.agg(F.min("message")["row"].alias("node"))
    nodes = links.selectExpr("row AS node", "message.turn AS first_turn")
    threads = find_roots(nodes.join(first_replies, "node", "left")).withColumnRenamed(
        "node", "row"
    )
    details = links.selectExpr("row", "parent.turn AS parent_turn", "quote_level")
    return stored(details.join(threads, "row"))
