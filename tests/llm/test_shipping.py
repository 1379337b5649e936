"""Test that task code can be unpickled on executors without the package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from crawlsight.llm import (
    bin_completion,
    blocks,
    bpe,
    hnsw,
    jaccard_tasks,
    lexicon,
    page_outline,
)

LOAD_WITHOUT_PACKAGE = """
import pickle, sys
sys.modules["crawlsight"] = None
pickle.load(sys.stdin.buffer)
"""


def test_task_modules_are_pickled_by_value():
    modules = [bin_completion, blocks, bpe, hnsw, jaccard_tasks, lexicon, page_outline]
    command = [sys.executable, "-c", LOAD_WITHOUT_PACKAGE]
    subprocess.run(command, input=cloudpickle.dumps(modules), check=True)
