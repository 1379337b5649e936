"""Test that interrupted or repeated retention runs neither lose nor double-count records."""

import pytest

from crawlsight.plans.loading.incremental import create_record_table
from crawlsight.plans.loading.retention import describe_retention, expire_records
from crawlsight.sources.filesystem import Folder
from tests.comparing import assert_same_rows
from tests.samples import at, event, make_records_df


@pytest.mark.parametrize("n_steps_done", [1, 2])
def test_retention_recovers_from_interrupted_run(
    spark, tmp_path, monkeypatch, n_steps_done
):
    def publish_with_injected_failure(*args) -> None:
        if next(step_counter) == n_steps_done:
            raise OSError("stopped on purpose")
        original_publish_text(*args)

    table_dirs = str(tmp_path / "records"), str(tmp_path / "summary")
    events = [event(seconds, "é€") for seconds in (0, 0, 10, 20, 30)] + [
        event(0, "x", level="WARN")
    ]
    create_record_table(make_records_df(spark, events), table_dirs[0])
    original_publish_text = Folder.publish_text
    step_counter = iter(range(100))
    monkeypatch.setattr(Folder, "publish_text", publish_with_injected_failure)
    with pytest.raises(OSError, match="stopped on purpose"):
        expire_records(spark, *table_dirs, at(10))
    for _ in range(2):
        expire_records(spark, *table_dirs, at(20))
    counts_df = describe_retention(spark, *table_dirs).select(
        "debug_level", "n_kept", "n_folded", "kept_chars"
    )
    assert_same_rows(counts_df, [("INFO", 2, 3, 4), ("WARN", 1, 0, 1)])
