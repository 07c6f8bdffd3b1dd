"""Load files of the film model for a data warehouse.

Warehouses load Parquet directly, and it keeps types, nulls and any text as they are.
Only rows whose references resolve are exported; the others are written apart, so that
they can be looked into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators.model import MODEL_TABLES, build_film_model, typed_movie, typed_name, typed_usertag
from cinelake.operators.quality import enforce_gate, quality_gate
from cinelake.session import new_work_dir
from cinelake.sources import Sources, require_source_columns


def split_by_references(rows: DataFrame, known: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Rows whose value of every given column is in that column's table of ids, and all others, null ids included."""
    sound, broken = rows, None
    for column, ids in known.items():
        part = sound.join(ids.select(column), column, "left_anti").select(*rows.columns)
        broken = part if broken is None else broken.unionByName(part)
        sound = sound.join(ids.select(column), column, "left_semi").select(*rows.columns)
    return sound, broken


def export_model(sources: Sources, output_root: str) -> DataFrame:
    """Check the model, write its load files and return (table_name, exported, rejected).

    Each table goes to ``<output_root>/<table>``, rows with broken references to
    ``<output_root>/rejected/<table>``; both replace an earlier export. If a check fails,
    :class:`~cinelake.operators.quality.QualityGateError` is raised and nothing is written there.
    """
    spark = sources.spark
    require_source_columns(sources)
    model, aside = build_film_model(sources), new_work_dir(spark, "export-movie")
    model.movie.write.parquet(aside)  # the checks, the references and the export all read it
    movie = spark.read.parquet(aside)
    enforce_gate(quality_gate(sources["title_basics"], movie, sources["name_basics"], model.name))

    films, persons = {"imdb_id": movie}, {"name_id": model.name}
    parts = {"movie": (typed_movie(movie), None), "name": (typed_name(model.name), None)}
    for table, rows, known in (
        ("moviegenre", model.moviegenre, films), ("castcrew", model.castcrew, films | persons),
        ("usertag", typed_usertag(model.usertag), films), ("genometag", model.genometag, films),
    ):
        parts[table] = split_by_references(rows, known)
    counts = []
    for table in MODEL_TABLES:
        sound, broken = parts[table]
        paths = f"{output_root}/{table}", f"{output_root}/rejected/{table}"
        for rows, path in zip((sound, sound.limit(0) if broken is None else broken), paths, strict=True):
            rows.write.mode("overwrite").parquet(path)
        counts.append((table, *(spark.read.parquet(path).count() for path in paths)))
    return spark.createDataFrame(counts, "table_name string, exported bigint, rejected bigint")


def warehouse_export(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Export the model of the source tables; without ``output_root``, to a new shared work folder."""
    return export_model(Sources(spark, source_dir), output_root or new_work_dir(spark, "warehouse"))


#: Reference SQL: exported and rejected rows of each table, from the six model tables as views.
WAREHOUSE_EXPORT_SQL = """
SELECT 'movie', count(*), 0 FROM movie UNION ALL SELECT 'name', count(*), 0 FROM name
UNION ALL SELECT 'moviegenre', count_if(ok), count_if(NOT ok) FROM (SELECT coalesce(imdb_id IN (SELECT imdb_id FROM movie), false) AS ok FROM moviegenre)
UNION ALL SELECT 'usertag', count_if(ok), count_if(NOT ok) FROM (SELECT coalesce(imdb_id IN (SELECT imdb_id FROM movie), false) AS ok FROM usertag)
UNION ALL SELECT 'genometag', count_if(ok), count_if(NOT ok) FROM (SELECT coalesce(imdb_id IN (SELECT imdb_id FROM movie), false) AS ok FROM genometag)
UNION ALL SELECT 'castcrew', count_if(ok), count_if(NOT ok) FROM (
    SELECT coalesce(imdb_id IN (SELECT imdb_id FROM movie) AND name_id IN (SELECT name_id FROM name), false) AS ok FROM castcrew)
"""
