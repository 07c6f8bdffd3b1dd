"""Refreshes that update written tables instead of rebuilding them.

Daily rating refresh
    Site ratings are kept as additive sums per batch and film: row count, non-null
    count and exact rating sum. By default a batch is one UTC day of ``rated_at``. A
    batch given again replaces its earlier share, so repeating it changes nothing and
    a day that has grown since is brought up to date. A run writes only the differences
    from the sums so far and the movie rows of the films they concern.

Weekly title refresh
    A new catalogue snapshot is merged into the movie table by ``imdb_id``: new films
    are inserted, films no longer present deleted, and rows that differ in a field or
    in their blended rating updated. Unchanged films are not written.

Model refresh
    All six written tables are brought up to date with the sources. The new tables are
    written aside, checked and compared with the old ones; then those that changed are
    replaced. A failed check leaves every old table as it was. A run stopped while it
    replaces tables is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions import utc_day
from cinelake.operators.model import MODEL_TABLES, build_film_model
from cinelake.operators.quality import enforce_gate, quality_gate
from cinelake.operators.ratings import (
    MOVIE_COLUMNS,
    attach_ratings_detail,
    blend_ratings,
    movie_base,
    rating_micros,
    rating_state,
)
from cinelake.plans.build import DEFAULT_PARTITIONS, read_model_table, table_path, write_model
from cinelake.plans.versions import MOST_VERSIONS, KeyedTable, Versions
from cinelake.session import new_work_dir
from cinelake.sources import Sources, require_source_columns
from cinelake.sources.tables import read_or_empty


# --- daily rating refresh -------------------------------------------------

SUMS = ["ratings", "rated", "rating_micros"]
SHARE_SCHEMA = "batch string, movie_id bigint, ratings bigint, rated bigint, rating_micros bigint"


def batch_shares(ratings: DataFrame, batch_column: str | None = None) -> DataFrame:
    """Additive sums per batch and film, combined map-side before the shuffle.

    A row's batch is ``batch_column`` as text, or else the UTC day of ``rated_at``.
    """
    batch = F.col(batch_column).cast("string") if batch_column else utc_day("rated_at").cast("string")
    return ratings.groupBy(batch.alias("batch"), "movie_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count("rating").alias("rated"),
        F.coalesce(F.sum(rating_micros(F.col("rating"))), F.lit(0)).cast("bigint").alias("rating_micros"),
    )


def _added_up(shares: DataFrame, *keys: str) -> DataFrame:
    """Sums by the given columns, without those that cancel out."""
    sums = shares.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in SUMS))
    return sums.where(" or ".join(f"{c} <> 0" for c in SUMS))


class RatingRefresh:
    """Kept site-rating sums and the movie table they blend into.

    Every run adds to a log, under ``state_root``, by how much the sums per batch and film
    have changed; adding up the log gives the sums. The movie table is a
    :class:`~cinelake.plans.versions.KeyedTable` beside it. A run counts once its marker
    is written, so one stopped part-way is simply repeated.

    A batch must be given whole, since it replaces what the state has of it. A feed that
    delivers only new rows, late ones for old days included, should name its own batch
    column, such as the arrival date.
    """

    def __init__(self, sources: Sources, state_root: str):
        self.sources = sources
        self.spark = sources.spark
        self.log = Versions(self.spark, state_root)
        self.movies = KeyedTable(self.spark, f"{self.log.root}/movie", "imdb_id")

    def committed_version(self) -> int | None:
        """The latest committed version (one small read), or None."""
        found = self.log.latest()
        return None if found is None else found.version

    def _committed(self):
        found = self.log.latest()
        if found is None:
            raise ValueError(f"no committed rating state under {self.log.root}")
        return found

    def _shares(self) -> DataFrame:
        """The log: changes of the sums per batch and film."""
        found = self._committed()
        return self.log.read("shares", found.base, found.version, SHARE_SCHEMA)

    def state(self) -> DataFrame:
        """Per-film additive state of the committed version."""
        return _added_up(self._shares(), "movie_id")

    def applied_batches(self) -> DataFrame:
        return _added_up(self._shares(), "batch").select("batch")

    def movie(self) -> DataFrame:
        return self.movies.read(int(self._committed().detail))

    def _blend(self, films: DataFrame, state: DataFrame) -> DataFrame:
        s = self.sources
        title_basics = s["title_basics"].join(
            films, F.regexp_replace("tconst", "[^0-9]", "") == films.imdb_id, "left_semi")
        detail = attach_ratings_detail(title_basics, s["title_ratings"], s["ml_links"], s["ml_movies"], state)
        return blend_ratings(detail).select(*MOVIE_COLUMNS)

    def initialise(self) -> int:
        """Version 0: no site ratings applied; movie blended from catalogue ratings only."""
        if self.committed_version() is not None:
            return self._committed().version
        empty = self.log.write(self.spark.createDataFrame([], SHARE_SCHEMA), "shares", 0)
        films = movie_base(self.sources["title_basics"]).select("imdb_id").distinct()
        self.log.commit(0, 0, self.movies.replace(self._blend(films, _added_up(empty, "movie_id"))))
        return 0

    def apply(self, ratings: DataFrame, batch_column: str | None = None) -> int:
        """Merge whole batches of ratings and re-blend the films they change.

        The given rows are read once, into their sums per batch and film. What these differ
        by from the sums so far is added to the log. Returns the new committed version.
        """
        found = self._committed()
        new, shares = found.version + 1, self._shares()
        given = self.log.write(batch_shares(ratings, batch_column), "given", new)
        batches = given.select(F.col("batch").alias("_batch")).distinct()
        old = shares.join(batches, shares["batch"].eqNullSafe(F.col("_batch")), "left_semi")
        changes = _added_up(given.unionByName(old.select("batch", "movie_id", *((-F.col(c)).alias(c) for c in SUMS))), "batch", "movie_id")
        changes = self.log.write(changes, "changes", new)
        whole = new - found.base >= MOST_VERSIONS
        self.log.write(_added_up(shares.unionByName(changes), "batch", "movie_id") if whole else changes, "shares", new)

        sites = _added_up(changes, "movie_id").select("movie_id")
        links = self.sources["ml_links"].select("movie_id", "imdb_id")
        films = links.join(sites, "movie_id", "left_semi").select("imdb_id").distinct()
        # A changed film may be linked to further site films, whose sums count too.
        needed = links.join(films, "imdb_id", "left_semi").select("movie_id").distinct()
        state = _added_up(shares.unionByName(changes).join(needed, "movie_id", "left_semi"), "movie_id")
        films = films.join(movie_base(self.sources["title_basics"]), "imdb_id", "left_semi")
        self.log.commit(new, new if whole else found.base, self.movies.update(films, self._blend(films, state)))
        return new


def incremental_rating_refresh_job(spark: SparkSession, source_dir: str, state_root: str | None = None,
                                   batch_column: str | None = None, days: int = 2) -> DataFrame:
    """Bring the kept rating state up to date with the ratings table; return the movie ratings.

    A new state first takes the whole history but the last ``days`` batches, then those
    one after the other, as daily runs would. A later run replaces every batch by what
    the table now has of it, late rows included. ``batch_column`` names another batch
    than the UTC day of ``rated_at``; the source table must have it.
    """
    sources = Sources(spark, source_dir)
    refresh = RatingRefresh(sources, state_root or new_work_dir(spark, "rating-state"))
    ratings = sources.raw("ml_ratings") if batch_column else sources["ml_ratings"]
    if refresh.committed_version() is not None:
        refresh.apply(ratings, batch_column)
        return refresh.movie().select("imdb_id", "average_rating")
    refresh.initialise()
    batch = F.col(batch_column).cast("string") if batch_column else utc_day("rated_at").cast("string")
    last = [r["batch"] for r in ratings.select(batch.alias("batch")).distinct().orderBy(F.desc("batch")).limit(days).collect()]
    refresh.apply(ratings.where(~F.coalesce(batch.isin(last), F.lit(False))), batch_column)
    for day in sorted(d for d in last if d is not None):
        refresh.apply(ratings.where(batch == day), batch_column)
    return refresh.movie().select("imdb_id", "average_rating")


# --- weekly title refresh -------------------------------------------------

def current_movie_rows(sources: Sources, state: DataFrame | None = None) -> DataFrame:
    """The movie rows that the current sources give.

    Ratings come from sums per site film: ``state`` if it is kept (see
    :class:`RatingRefresh`), or else the ratings table aggregated once.
    """
    s = sources
    state = rating_state(s["ml_ratings"]) if state is None else state
    detail = attach_ratings_detail(s["title_basics"], s["title_ratings"], s["ml_links"], s["ml_movies"], state)
    return blend_ratings(detail).select(*MOVIE_COLUMNS)


def weekly_title_refresh(movies: KeyedTable, sources: Sources, state: DataFrame | None = None) -> DataFrame:
    """Merge the current catalogue snapshot into a written movie table and return the table.

    Films of the snapshot are updated or inserted and all others deleted; only films whose
    rows differ are written. A run that stops leaves the table as it was.
    """
    movies.merge(current_movie_rows(sources, state))
    return movies.read()


def weekly_title_refresh_job(spark: SparkSession, source_dir: str, movie_path: str) -> DataFrame:
    """Bring the movie table written at ``movie_path`` up to date; the first run creates it."""
    return weekly_title_refresh(KeyedTable(spark, movie_path, "imdb_id"), Sources(spark, source_dir))


# --- model refresh ----------------------------------------------------------

#: Rows that one task compares.
ROWS_PER_TASK = 2_000_000


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """(row_count, added, removed) of a table that changed; repeated rows count each.

    Nulls are equal to each other. Most rows differ from all others of their table, so
    they are not counted before they are shuffled, and tasks grow in number, not in size.
    """
    tasks = (before.count() + after.count()) // ROWS_PER_TASK + 1
    both = after.withColumn("_now", F.lit(1)).unionByName(before.withColumn("_now", F.lit(-1))).repartition(tasks, *after.columns)
    rows = both.groupBy(*after.columns).agg(F.count_if(F.col("_now") > 0).alias("_rows"), F.sum("_now").alias("_change"))
    return rows.agg(*(
        F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name)
        for name, value in {
            "row_count": F.col("_rows"),
            "added": F.greatest(F.col("_change"), F.lit(0)),
            "removed": F.greatest(-F.col("_change"), F.lit(0)),
        }.items()
    ))


def refresh_film_model(sources: Sources, output_root: str, partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Bring the model written at ``output_root`` up to date; return each table's changes.

    Raises :class:`~cinelake.operators.quality.QualityGateError` before any table is
    replaced. A run that stops while replacing is simply repeated: a table that it has
    left empty, or not at all, counts as one without rows.
    """
    spark = sources.spark
    require_source_columns(sources)
    aside, report = new_work_dir(spark, "model-aside"), new_work_dir(spark, "model-changes")
    write_model(build_film_model(sources), aside, partitions)
    movie, name = read_model_table(spark, aside, "movie"), read_model_table(spark, aside, "name")
    enforce_gate(quality_gate(sources["title_basics"], movie, sources["name_basics"], name))
    for table in MODEL_TABLES:
        after = read_model_table(spark, aside, table)
        before = read_or_empty(spark, table_path(output_root, table), after.schema)
        changes = row_changes(before, after)
        changes.select(F.lit(table).alias("table_name"), "*").write.mode("append").parquet(report)
    changes = spark.read.parquet(report)
    for row in changes.where("added > 0 or removed > 0").collect():
        read_model_table(spark, aside, row.table_name).write.mode("overwrite").parquet(table_path(output_root, row.table_name))
    return changes
