"""Plan shape of the batch pipelines: no Python in the hot path, no single-task windows, pruned scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from keyflow.plans import balances as B
from keyflow.plans import enrichment as EN
from keyflow.plans import preferences as P
from keyflow.plans import words as W

PIPELINES = [
    W.word_count_from, W.word_count_unicode_from, P.preference_counts_from, B.account_balances_from,
    EN.purchase_enrichment_from, B.balance_updates_from, EN.purchase_enrichment_asof_left_from,
    P.preference_count_updates_from, W.word_count_unicode_updates_from,
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("query", PIPELINES, ids=[q.__name__ for q in PIPELINES])
def test_no_python_and_no_unpartitioned_window(spark, data_dir, query):
    plan = _plan(query(spark, f"{data_dir}/sf0.001"))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    for line in plan.splitlines():
        if "Window [" in line:
            # "Window [functions], [partition keys], [ordering]"; without partition
            # keys the middle group is left out of the plan text.
            groups = re.findall(r"\[[^\[\]]*\]", line.split("Window ", 1)[1])
            assert len(groups) == 3 and groups[1] != "[]", line


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(W.word_count_from(spark, f"{data_dir}/sf0.001"))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "key" not in read_schema.split("ReadSchema:", 1)[1]
