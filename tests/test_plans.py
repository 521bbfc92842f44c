"""Physical plans: no Python in the hot path, no pair explosions, pruned scans."""

from __future__ import annotations

import contextlib
import inspect
import io
import os

import pytest

from shelfwise.plans import catalog, events, quality, reports, state

ROOT_SCALE = "sf0.01"
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")

BATCH_JOBS = [
    (mod.__name__.rsplit(".", 1)[-1] + "." + name, fn)
    for mod in (reports, state, quality, catalog, events)
    for name, fn in inspect.getmembers(mod, inspect.isfunction)
    if fn.__module__ == mod.__name__ and not name.startswith("_")
    and "out" not in inspect.signature(fn).parameters
    and name not in ("handoff_chains", "co_borrow_components")
]


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def main_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], ROOT_SCALE)


@pytest.mark.parametrize("name,fn", BATCH_JOBS, ids=[n for n, _ in BATCH_JOBS])
def test_no_python_or_pairs(spark, main_root, name, fn):
    plan = plan_of(fn(spark, main_root))
    assert not [k for k in FORBIDDEN if k in plan], name


def test_open_loans_pushes_filter_to_scan(spark, main_root):
    plan = plan_of(state.open_loans(spark, main_root))
    assert "PushedFilters: [IsNotNull(loan_start), LessThanOrEqual(loan_start" in plan


def test_top_authors_reads_two_loan_columns(spark, main_root):
    plan = plan_of(reports.top_authors(spark, main_root))
    assert "ReadSchema: struct<loan_id:bigint,book_id:bigint>" in plan
