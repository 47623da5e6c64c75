"""Physical plans: built-in expressions only, partial aggregation, early limits, pruning."""

import inspect

import pytest

from feedstats.plans import archives, bus, collected, history, lines, listings

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _batch_jobs():
    for module in (archives, bus, collected, history, lines, listings):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and list(inspect.signature(fn).parameters) == ["spark", "base_dir"]:
                yield f"{module.__name__.rsplit('.', 1)[1]}.{name}", fn


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", list(_batch_jobs()), ids=[n for n, _ in _batch_jobs()])
def test_no_python_evaluation(spark, sf0001, name, job):
    plan = plan_of(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_means_are_partially_aggregated_before_the_shuffle(spark, sf0001):
    plan = plan_of(archives.archive_average_score(spark, sf0001))
    assert "partial_avg" in plan
    assert plan.index("partial_avg") > plan.index("Exchange")


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_of(archives.archive_average_score(spark, sf0001))
    assert "ReadSchema: struct<subreddit:string,score:int>" in plan


def test_page_trim_limits_rows_before_the_shuffle(spark, sf0001):
    plan = plan_of(listings.newest_per_subreddit(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_global_numbering_uses_a_range_partitioned_sort(spark, sf0001, monkeypatch):
    # The sorted rows are normally written first; without that, the sort is in the plan.
    monkeypatch.setattr("feedstats.operators.sizing.staged", lambda df, job: df)
    plan = plan_of(archives.rank_subreddits_by_count(spark, sf0001))
    assert "rangepartitioning" in plan


def test_payload_is_parsed_once_under_a_filter(spark, sf0001):
    # Every row is parsed once ("posts"); the other parses are for rows in doubt.
    for job, parses in [(bus.misrouted_messages, 2), (bus.producer_clock_gap, 2), (bus.malformed_message_quarantine_rows, 3)]:
        plan = plan_of(job(spark, sf0001))
        assert plan.count("(posts,") == 1
        assert plan.count("from_json") == parses
