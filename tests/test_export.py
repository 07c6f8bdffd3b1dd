"""The warehouse export against the model tables in DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from cinelake.operators.model import MODEL_TABLES, build_film_model
from cinelake.operators.quality import QualityGateError
from cinelake.plans.build import table_path, write_model
from cinelake.plans.export import WAREHOUSE_EXPORT_SQL, export_model
from cinelake.sources import Sources
from tests.conftest import assert_same_rows, data_root


def test_export_splits_rows_by_their_references(spark, scratch):
    sources = Sources(spark, os.path.join(data_root(), "sf0.01"))
    # Odd text made up for the test.
    odd = spark.createDataFrame([(1, 1, ' a,"b"\n\t\\N é ', 5), (1, 1, "", 5), (1, 1, None, 5), (1, 1, None, 5)], sources["ml_tags"].schema)
    sources.frames["ml_tags"] = sources["ml_tags"].unionByName(odd)
    write_model(build_film_model(sources), f"{scratch}/model")
    con = duckdb.connect()
    for table in MODEL_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{table_path(f'{scratch}/model', table)}/*.parquet')")
    for _ in range(2):  # a new export replaces the earlier one
        assert_same_rows(export_model(sources, f"{scratch}/out").collect(), con.execute(WAREHOUSE_EXPORT_SQL).fetchall(), "counts")
    for table in ("usertag", "castcrew"):
        back = spark.read.parquet(f"{scratch}/out/{table}").unionByName(spark.read.parquet(f"{scratch}/out/rejected/{table}"))
        if table == "usertag":
            back = back.withColumn("timestamp", F.unix_seconds("timestamp"))
        assert_same_rows(back.collect(), con.execute(f"SELECT {', '.join(back.columns)} FROM {table}").fetchall(), table)


def test_failed_check_exports_nothing(spark, scratch):
    sources = Sources(spark, os.path.join(data_root(), "sf0.001"))
    sources.frames["name_basics"] = sources["name_basics"].withColumn("nconst", F.lit("nm"))
    with pytest.raises(QualityGateError):
        export_model(sources, f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")
