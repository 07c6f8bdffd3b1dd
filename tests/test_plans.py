"""Physical plans stay JVM-side, avoid Cartesian products and push filters down."""

from __future__ import annotations

import contextlib
import inspect
import io
import os

import pytest

from cinelake.plans import jobs
from tests.conftest import data_root

READ_ONLY_JOBS = [
    fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
    and name not in {"open_sources", "register_model_views", "build_film_model", "write_movie_by_year",
                     "incremental_rating_refresh", "streaming_rating_rollup", "streaming_usertag_append",
                     "watermarked_daily_rating_counts"}
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_no_python_or_cartesian_nodes(spark, job):
    text = plan_text(job(spark, os.path.join(data_root(), "sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, node


def test_top_k_has_no_global_sort(spark):
    text = plan_text(jobs.top_films_of_year(spark, os.path.join(data_root(), "sf0.01")))
    assert "TakeOrderedAndProject" in text


def test_film_and_year_filters_reach_the_scan(spark):
    text = plan_text(jobs.top_films_of_year(spark, os.path.join(data_root(), "sf0.01")))
    assert "EqualTo(title_type,movie)" in text
    assert "EqualTo(start_year,2017)" in text


def test_scans_read_only_needed_columns(spark):
    text = plan_text(jobs.ml_rating_rollup(spark, os.path.join(data_root(), "sf0.01")))
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in text


def test_ratings_are_aggregated_before_joining(spark):
    text = plan_text(jobs.build_movie_table(spark, os.path.join(data_root(), "sf0.01")))
    assert "partial_count" in text
