"""Physical plans: no cartesian products, nested-loop joins or Python evaluation."""

from __future__ import annotations

import inspect

import pytest
from builders import EDGE_EVENTS, EDGE_LEDGER, clickstream, ledger

from touchline.plans import jobs, refresh

FORBIDDEN = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
    "FlatMapGroupsInPandas",
    "MapInPandas",
)

# Jobs that write stores run Spark jobs of their own before returning; their
# returned frames are plain reads, so the batch queries are the ones to check.
QUERIES = [
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
]


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_forbidden_operator(spark, tiny, name):
    df = getattr(jobs, name)(spark, tiny)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]


def test_sessionize_reads_the_ranked_events_twice_from_storage(spark, tiny):
    df = jobs.sessionize(spark, tiny)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The join back and the slice summary both read the persisted level-1
    # rows, so the clickstream is scanned, parsed and shuffled once.
    assert plan.count("InMemoryTableScan") >= 2


def test_writing_jobs_leave_nothing_cached(spark, tmp_path):
    def cached():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    # Users of its own, so that no other query's cached events are the same.
    rows = [("only here", *row[1:]) for row in EDGE_EVENTS if row[0] == "a"]
    events, purchases = clickstream(spark, rows), ledger(spark, EDGE_LEDGER)
    before = cached()
    refresh.write_sessions(events, str(tmp_path / "sessions"))
    refresh.refresh_projection(events, purchases, str(tmp_path / "projection"))
    assert cached() <= before
    assert spark.read.parquet(str(tmp_path / "sessions")).count() == 3
    with pytest.raises(Exception, match="sessionize"):
        refresh.write_sessions(clickstream(spark, [("u", "e", "purchase", None, "{}")]), str(tmp_path / "bad"))
    assert cached() <= before
