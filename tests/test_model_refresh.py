"""The refresh of a written model against a full rebuild."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cinelake.operators.model import MODEL_TABLES, build_film_model
from cinelake.operators.quality import QualityGateError
from cinelake.plans.build import read_model_table, run_build, table_path
from cinelake.plans.refresh import refresh_film_model, row_changes
from cinelake.sources import Sources
from tests.conftest import assert_same_rows, data_root
from tests.test_plans import plan_text


def test_changes_count_repeated_and_null_rows(spark):
    before = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "id int, v string")
    after = spark.createDataFrame([(1, "a"), (2, None), (2, None), (3, "d")], "id int, v string")
    assert tuple(row_changes(before, after).first()) == (4, 2, 2)
    assert tuple(row_changes(before.limit(0), after.limit(0)).first()) == (0, 0, 0)


def test_changes_are_counted_by_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr("cinelake.plans.refresh.ROWS_PER_TASK", 100)
    before, after = (spark.range(k, k + 1000).selectExpr("id", "if(id % 2 = 0, 0.0D, -0.0D) AS v") for k in (0, 10))
    changes = row_changes(before, after)
    assert tuple(changes.first()) == (1000, 10, 10)
    plan = plan_text(changes)
    assert plan.count("hashpartitioning") == 1 and ", 21), REPARTITION_BY_NUM" in plan


def test_refresh_equals_rebuild_and_failed_checks_keep_tables(spark, scratch):
    folder = os.path.join(data_root(), "sf0.001")
    now = Sources(spark, folder)
    fewer = {"title_basics": now["title_basics"].where("start_year <> '2017'"), "ml_tags": now["ml_tags"].where("user_id % 2 = 0")}
    run_build(Sources(spark, folder, frames=fewer), scratch)
    first = {r.table_name: r for r in refresh_film_model(now, scratch).collect()}
    assert first["movie"].added > 0 and first["usertag"].added > 0 and first["name"].added == 0
    for table, rows in build_film_model(now).tables().items():
        assert_same_rows(read_model_table(spark, scratch, table).collect(), rows.collect(), table)
    broken = Sources(spark, folder, frames={"name_basics": now["name_basics"].withColumn("nconst", F.lit("nm"))})
    with pytest.raises(QualityGateError):
        refresh_film_model(broken, scratch)
    again = refresh_film_model(now, scratch).collect()
    assert len(again) == len(MODEL_TABLES) and all(r.added == r.removed == 0 for r in again)


def test_refresh_after_a_stop_gives_all_tables(spark, scratch):
    sources = Sources(spark, os.path.join(data_root(), "sf0.001"))
    run_build(sources, scratch)
    # A stopped run has left one table without files and another one not at all.
    stopped = os.path.join(scratch, "stopped")
    for table in ("moviegenre", "castcrew"):
        os.rename(table_path(scratch, table), f"{stopped}-{table}")
    os.makedirs(table_path(scratch, "moviegenre"))
    changes = {r.table_name: r for r in refresh_film_model(sources, scratch).collect()}
    assert changes["moviegenre"].added == changes["moviegenre"].row_count > 0 == changes["movie"].added
    for table, rows in build_film_model(sources).tables().items():
        assert_same_rows(read_model_table(spark, scratch, table).collect(), rows.collect(), table)
