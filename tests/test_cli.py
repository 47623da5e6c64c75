"""The command line lists jobs and writes a job's result without overwriting."""

import posixpath

import pytest

from feedstats.__main__ import jobs, main


def test_every_job_is_listed():
    names = jobs()
    assert "archive_average_score" in names and "windowed_line_stats" in names
    assert all(fn.__doc__ for fn in names.values())


def test_writes_result_and_refuses_existing_output(spark, sf0001, scratch):
    out = posixpath.join(scratch, "out")
    assert main(["archive_post_count", sf0001, out]) == 0
    assert spark.read.parquet(out).first().post_count > 0
    with pytest.raises(Exception):
        main(["archive_post_count", sf0001, out])
