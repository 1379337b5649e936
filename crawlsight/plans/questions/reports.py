"""End-to-end reports that read raw files and write a table of answers.

Each row has a ``question``, the top-ranked value as ``answer`` (null for plain counts) and a count
``n``. A ranking question with no candidates produces no row. A rerun overwrites the report, and an
interrupted run leaves the previous one intact.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsight.functions import record
from crawlsight.functions.aggregates import most_frequent, total
from crawlsight.functions.lines import CLIENT_TAG
from crawlsight.functions.messages import short_name
from crawlsight.functions.record import API_STAGE, WARN_LEVEL
from crawlsight.operators.inverted_index import InvertedIndex
from crawlsight.plans.loading.files import read_client_records, read_log_records
from crawlsight.plans.questions.boards import compute_leaderboards, entry_label
from crawlsight.plans.questions.log import DEFAULT_CLIENT, count_repos
from crawlsight.plans.questions.matches import count_matches, count_entries_per_name
from crawlsight.sources.archive import restored_catalog_folder, restored_log_folder
from crawlsight.sources.raw_files import read_catalog
from crawlsight.sources.scratch import materialize, scratch_folder
from crawlsight.sources.stored_table import publish

_LEADERBOARD_BY_QUESTION = {
    "top_client_by_requests": "client_requests",
    "top_client_by_failures": "client_failures",
    "most_active_hour": "hours",
    "most_active_repo": "repos",
    "top_failing_access_key": "failing_keys",
}


def profile_answers(leaderboards: DataFrame) -> DataFrame:
    """Compute the eight log profile answers from the output of ``compute_leaderboards``."""
    board, n = F.col("board"), F.col("n")
    sort_key = F.when(
        entry_label().isNotNull(), F.struct((-n).alias("rank"), "number", "text")
    )

    def build_top_answer(question: str) -> Column:
        top_entry = F.min(F.when(board == _LEADERBOARD_BY_QUESTION[question], sort_key))
        label = F.coalesce(top_entry["number"].cast("string"), top_entry["text"])
        return _answer(question, -top_entry["rank"], label)

    return _answer_rows(
        leaderboards,
        _answer("log_record_count", total(F.when(board == "hours", n))),
        _answer("warn_count", total(F.when(board == "warnings", n))),
        _answer("api_distinct_repos", F.count_if(board == "repos")),
        *map(build_top_answer, _LEADERBOARD_BY_QUESTION),
    )


def catalog_answers(matches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the three catalog answers, using ``n_pairs`` and ``n_failed`` per ``name``."""
    n_failed = F.nullif("n_failed", F.lit(0))
    top_failing_name = most_frequent(F.col("name"), F.col("n_failed"))
    size_answer = _answer_rows(catalog, _answer("catalog_record_count", F.count("*")))
    match_answers = _answer_rows(
        matches,
        _answer("catalog_match_count", total("n_pairs")),
        _answer("top_failing_catalog_repo", F.max(n_failed), top_failing_name),
    )
    return size_answer.unionByName(match_answers)


def write_log_profile(
    spark: SparkSession,
    log_dir: str,
    output_dir: str,
    stage: str = API_STAGE,
    level: str = WARN_LEVEL,
    client_tag: str = CLIENT_TAG,
) -> DataFrame:
    """Write the eight profile answers for raw log files to ``output_dir/report``."""
    leaderboards = compute_leaderboards(
        read_log_records(spark, log_dir, client_tag), stage, level
    )
    return publish(profile_answers(leaderboards), f"{output_dir}/report")


def write_client_report(
    spark: SparkSession,
    log_dir: str,
    output_dir: str,
    client: int = DEFAULT_CLIENT,
    client_tag: str = CLIENT_TAG,
) -> DataFrame:
    """Index raw log files by client and count one client's repositories by scan and by lookup.

    Writes the index to ``output_dir/index`` and the two result rows, whose counts must match, to
    ``output_dir/report``.
    """
    records = read_log_records(spark, log_dir, client_tag)
    index = InvertedIndex.build(records, "download_id", f"{output_dir}/index")
    records_by_method = {
        "scan": read_client_records(spark, log_dir, client, client_tag),
        "index": index.lookup(client),
    }
    scan_counts, index_counts = (
        count_repos(client_records).select(F.lit(method).alias("method"), "*")
        for method, client_records in records_by_method.items()
    )
    return publish(scan_counts.unionByName(index_counts), f"{output_dir}/report")


def write_catalog_report(
    spark: SparkSession,
    log_dir: str,
    catalog_dir: str,
    output_dir: str,
    client_tag: str = CLIENT_TAG,
) -> DataFrame:
    """Write the three answers for a CSV catalog and raw log files to ``output_dir/report``."""
    records = read_log_records(spark, log_dir, client_tag)
    catalog = read_catalog(spark, catalog_dir)
    answers = catalog_answers(
        count_matches(records, count_entries_per_name(catalog)), catalog
    )
    return publish(answers, f"{output_dir}/report")


def write_answers(
    spark: SparkSession,
    log_dir: str,
    catalog_dir: str,
    output_dir: str,
    stage: str = API_STAGE,
    level: str = WARN_LEVEL,
    client: int = DEFAULT_CLIENT,
    client_tag: str = CLIENT_TAG,
) -> DataFrame:
    """Write the answers to all thirteen standard questions to ``output_dir/report``.

    The log is parsed once into a client index in ``output_dir/index``, and all leaderboards are
    computed in a single pass over it. The client's repositories are counted from both the index
    and the raw files as a consistency check.
    """
    records = read_log_records(spark, log_dir, client_tag)
    index = InvertedIndex.build(records, "download_id", f"{output_dir}/index")
    leaderboards = materialize(
        compute_leaderboards(index.records(), stage, level, with_all_repos=True)
    )
    catalog = read_catalog(spark, catalog_dir)
    answers = profile_answers(leaderboards).unionByName(
        catalog_answers(_matches_from_leaderboards(leaderboards, catalog), catalog)
    )
    for question, client_records in (
        (
            "client_distinct_repos",
            read_client_records(spark, log_dir, client, client_tag),
        ),
        ("client_distinct_repos_indexed", index.lookup(client)),
    ):
        answer = _answer(question, F.count_distinct("repo"))
        answers = answers.unionByName(
            _answer_rows(client_records.select(record.repo()), answer)
        )
    return publish(answers, f"{output_dir}/report")


def log_profile_report(
    spark: SparkSession,
    data_dir: str,
    stage: str = API_STAGE,
    level: str = WARN_LEVEL,
    client_tag: str = CLIENT_TAG,
) -> DataFrame:
    """Profile the raw log: counts, busiest client, hour and repo, top failing client and key."""
    log_dir = restored_log_folder(spark, data_dir)
    output_dir = scratch_folder(spark, "log-profile")
    return write_log_profile(spark, log_dir, output_dir, stage, level, client_tag)


def client_index_report(
    spark: SparkSession,
    data_dir: str,
    client: int = DEFAULT_CLIENT,
    client_tag: str = CLIENT_TAG,
) -> DataFrame:
    """Count one client's repositories in the raw log, with and without an index."""
    log_dir = restored_log_folder(spark, data_dir)
    output_dir = scratch_folder(spark, "client-report")
    return write_client_report(spark, log_dir, output_dir, client, client_tag)


def catalog_match_report(
    spark: SparkSession, data_dir: str, client_tag: str = CLIENT_TAG
) -> DataFrame:
    """Report the CSV catalog's row count, match count in the raw log and top failing name."""
    input_dirs = restored_log_folder(spark, data_dir), restored_catalog_folder(
        spark, data_dir
    )
    output_dir = scratch_folder(spark, "catalog-report")
    return write_catalog_report(spark, *input_dirs, output_dir, client_tag=client_tag)


def answer_report(
    spark: SparkSession,
    data_dir: str,
    stage: str = API_STAGE,
    level: str = WARN_LEVEL,
    client: int = DEFAULT_CLIENT,
    client_tag: str = CLIENT_TAG,
) -> DataFrame:
    """Answer all thirteen standard questions for the raw log and the CSV catalog."""
    input_dirs = restored_log_folder(spark, data_dir), restored_catalog_folder(
        spark, data_dir
    )
    output_dir = scratch_folder(spark, "answers")
    return write_answers(
        spark, *input_dirs, output_dir, stage, level, client, client_tag
    )


def _matches_from_leaderboards(
    leaderboards: DataFrame, catalog: DataFrame
) -> DataFrame:
    board = F.col("board")
    metrics = {"n_pairs": "all_repos", "n_failed": "failing_repos"}
    record_counts = (
        leaderboards.where(board.isin(*metrics.values()))
        .groupBy(short_name(F.col("text")).alias("name"))
        .agg(
            *(
                total(F.when(board == source, F.col("n"))).alias(metric)
                for metric, source in metrics.items()
            )
        )
    )
    matches = record_counts.join(count_entries_per_name(catalog), "name")
    return matches.withColumns(
        {metric: F.col(metric) * F.col("n_entries") for metric in metrics}
    )


def _answer(question: str, n: Column, answer: Column | None = None) -> Column:
    return F.struct(
        F.lit(question).alias("question"),
        F.lit(answer).cast("string").alias("answer"),
        n.alias("n"),
    )


def _answer_rows(df: DataFrame, *answers: Column) -> DataFrame:
    """Aggregate ``df`` into one row per answer expression, dropping rows where ``n`` is null."""
    aggregated = df.agg(F.array(*answers).alias("answers"))
    return aggregated.select(F.inline("answers")).where(F.col("n").isNotNull())
