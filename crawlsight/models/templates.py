"""Learns message templates, such as ``Saved <*> rows of <*>``, without token-specific rules.

Messages are first grouped by stage and first token. A token is *constant* if most of the group's
distinct messages have it at the same position, counted from the start or the end. Each run of other
tokens is masked with one wildcard. Messages with the same masked text form the groups of the next
pass, which recovers the constant tokens of rare templates that were grouped with a frequent one.

A new message goes through the same passes, each a join on its group, which avoids scanning a list
of patterns. It is *novel* if the result matches no known template.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsight.functions.aggregates import sum_columns
from crawlsight.functions.lines import CLIENT_TAG
from crawlsight.operators.parsing import parse_records
from crawlsight.sources import tables
from crawlsight.sources.scratch import materialize, scratch_folder
from crawlsight.sources.stored_table import publish, read_table

WILDCARD = "<*>"

_GROUP_KEYS = ["retrieval_stage", "template"]
_TRUNCATION_FREQUENCY_RATIO = 20
_PASSES = ("fixed-words-1", "fixed-words-2")


def learn_templates(
    records: DataFrame, model_dir: str, min_records: int = 3
) -> DataFrame:
    """Train and save the model, and return each stage's templates with their ``n_records``.

    First tokens and templates must occur in at least ``min_records`` records. Templates identified
    as truncated are excluded even if they meet that threshold.
    """
    is_frequent = F.col("n_records") >= min_records
    messages = materialize(
        records.groupBy("retrieval_stage", "rest").agg(F.count("*").alias("n_records"))
    )
    first_tokens = messages.groupBy("retrieval_stage", _first_token()).agg(
        *sum_columns("n_records")
    )
    first_tokens = publish(first_tokens.where(is_frequent), f"{model_dir}/openers")
    messages = _group_by_first_token(messages, first_tokens)
    for name in _PASSES:
        messages = _mask_variable_tokens(
            messages, publish(_find_constant_tokens(messages), f"{model_dir}/{name}")
        )
        if name != _PASSES[-1]:
            messages = materialize(messages)
    templates = messages.groupBy(*_GROUP_KEYS).agg(*sum_columns("n_records"))
    candidates = materialize(
        templates.where(is_frequent & (F.col("template") != WILDCARD))
    )
    return publish(
        candidates.join(
            _find_truncated_templates(candidates), _GROUP_KEYS, "left_anti"
        ),
        f"{model_dir}/templates",
    )


def match_templates(records: DataFrame, model_dir: str) -> DataFrame:
    """Add each record's ``template``, how often it occurred in training, and ``is_novel``."""
    spark = records.sparkSession
    masked = _group_by_first_token(records, read_table(spark, f"{model_dir}/openers"))
    for name in _PASSES:
        masked = _mask_variable_tokens(masked, read_table(spark, f"{model_dir}/{name}"))
    is_known = F.col("n_records").isNotNull()
    return masked.join(
        read_table(spark, f"{model_dir}/templates"), _GROUP_KEYS, "left"
    ).select(
        *records.columns,
        F.when(is_known, F.col("template")).alias("template"),
        F.coalesce("n_records", F.lit(0)).alias("n_learned_from"),
        (~is_known).alias("is_novel"),
    )


def learn_message_templates(
    spark: SparkSession, data_dir: str, client_tag: str = CLIENT_TAG
) -> DataFrame:
    """Match each raw log record to a template learned from the typed log, or flag it as novel."""
    model_dir = scratch_folder(spark, "templates")
    learn_templates(tables.log_records(spark, data_dir), model_dir)
    new_records = parse_records(tables.log_lines(spark, data_dir), client_tag)
    return match_templates(
        new_records.select("line_id", "retrieval_stage", "rest"), model_dir
    )


def _find_truncated_templates(templates: DataFrame) -> DataFrame:
    """Find templates that are a prefix of a far more frequent one, even if cut off mid-token."""
    tokens = (
        templates.withColumn("words", F.split("template", " "))
        .select("*", F.posexplode("words").alias("place", "word"))
        .withColumn(
            "start", F.xxhash64("retrieval_stage", F.slice("words", 1, F.col("place")))
        )
    )
    next_tokens = tokens.groupBy("start", F.col("word").alias("sequel")).agg(
        F.max("n_records").alias("n")
    )
    return (
        tokens.where(F.col("place") == F.size("words") - 1)
        .where(F.col("template") != "")
        .join(next_tokens, "start")
        .where((F.col("word") == WILDCARD) | F.col("sequel").startswith(F.col("word")))
        .where(F.col("n") >= _TRUNCATION_FREQUENCY_RATIO * F.col("n_records"))
        .select(*_GROUP_KEYS)
    )


def _first_token() -> Column:
    return F.substring_index("rest", " ", 1).alias("opener")


def _group_by_first_token(messages: DataFrame, first_tokens: DataFrame) -> DataFrame:
    """Add the initial ``template``: the first token, or a wildcard if that token is rare."""
    frequent = first_tokens.select(
        "retrieval_stage", "opener", F.col("opener").alias("template")
    )
    grouped = messages.select("*", _first_token()).join(
        frequent, ["retrieval_stage", "opener"], "left"
    )
    return grouped.fillna({"template": WILDCARD}).drop("opener")


def _add_group_and_tokens(messages: DataFrame) -> DataFrame:
    return messages.withColumns(
        {"group": F.xxhash64(*_GROUP_KEYS), "words": F.split("rest", " ")}
    )


def _find_constant_tokens(messages: DataFrame) -> DataFrame:
    """Return each ``group``'s constant token or null per position, from ``front`` and ``back``.

    Tokens are counted and stored as hashes, which are much smaller than URL tokens.
    """
    tokenized = _add_group_and_tokens(messages).select(
        "group", "words", F.size("words").alias("n_words")
    )
    group_sizes = materialize(
        tokenized.groupBy("group").agg(F.count("*").alias("n_messages"))
    )
    # Positions from the end use Python-style negative indices: -1, -2 and so on.
    positions = F.explode(F.array("index", F.col("index") - F.col("n_words")))
    constant_tokens = materialize(
        tokenized.select(
            "group", "n_words", F.posexplode("words").alias("index", "word")
        )
        .select("group", positions.alias("place"), F.xxhash64("word").alias("word"))
        .groupBy("group", "place", "word")
        .count()
        .join(group_sizes, "group")
        .where(2 * F.col("count") > F.col("n_messages"))
    )
    token_maps = constant_tokens.groupBy("group").agg(
        F.map_from_entries(F.collect_list(F.struct("place", "word"))).alias("by_place"),
        F.sequence(F.lit(0), F.max(F.abs("place"))).alias("steps"),
    )
    return token_maps.select(
        "group",
        F.transform("steps", lambda offset: F.col("by_place")[offset]).alias("front"),
        F.transform("steps", lambda offset: F.col("by_place")[-1 - offset]).alias(
            "back"
        ),
    )


def _mask_variable_tokens(messages: DataFrame, constant_tokens: DataFrame) -> DataFrame:
    """Set ``template`` to the message with all but its group's constant tokens masked."""

    def mask_if_variable(token: Column, index: Column) -> Column:
        expected = F.get("front", index), F.get("back", F.size("words") - 1 - index)
        return F.when(F.xxhash64(token).isin(*expected), token).otherwise(WILDCARD)

    masked = F.array_join(F.transform("words", mask_if_variable), " ")
    return (
        _add_group_and_tokens(messages)
        .join(constant_tokens, "group", "left")
        .withColumn("template", F.regexp_replace(masked, r"<\*>(?: <\*>)++", WILDCARD))
        .select(messages.columns)
    )
