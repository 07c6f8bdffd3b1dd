"""The film table with its past: every row with the dates between which it was valid."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.ratings import MOVIE_COLUMNS
from cinelake.plans.versions import Versions

HISTORY_SCHEMA = (
    "imdb_id string, title string, release_year string, length_minutes string, is_adult string, average_rating double, "
    "valid_from date, valid_to date"
)


class FilmHistory:
    """Snapshots of the movie table merged under one folder, in order of their dates.

    Rows still valid are written anew with each snapshot, those that ended once and for
    all. A merge counts once its marker is written, so one that stopped is repeated.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.versions = spark, Versions(spark, root)

    def merge(self, movie: DataFrame, day: datetime.date) -> None:
        """Merge the snapshot of one date. The latest one merged again changes nothing; an earlier date is an error.

        Rows are the same if all columns are equal, nulls included; repeated rows count once.
        """
        found = self.versions.latest()
        if found is not None and day <= datetime.date.fromisoformat(found.detail):
            if day.isoformat() == found.detail:
                return
            raise ValueError(f"the history already goes up to {found.detail}")
        version = 0 if found is None else found.version + 1
        rows = movie.select(*MOVIE_COLUMNS, F.lit(day).alias("valid_from"), F.lit(True).alias("now"))
        if found is not None:
            valid = self.versions.read("valid", found.version, found.version, HISTORY_SCHEMA)
            rows = rows.unionByName(valid.drop("valid_to").withColumn("now", F.lit(False)))
        merged = rows.groupBy(*MOVIE_COLUMNS).agg(F.min("valid_from").alias("valid_from"), F.max("now").alias("now"))
        merged = self.versions.write(merged, "merged", version)
        for kind, end in (("valid", F.lit(None).cast("date")), ("ended", F.lit(day))):
            self.versions.write(merged.where(F.col("now") == F.lit(kind == "valid")).drop("now").withColumn("valid_to", end), kind, version)
        self.versions.commit(version, 0, day.isoformat())

    def read(self) -> DataFrame:
        """All rows there ever were; ``valid_to`` is null for those of the latest snapshot."""
        found = self.versions.latest()
        if found is None:
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        ended = self.versions.read("ended", found.base, found.version, HISTORY_SCHEMA)
        return ended.unionByName(self.versions.read("valid", found.version, found.version, HISTORY_SCHEMA))

    def as_of(self, day: datetime.date) -> DataFrame:
        """The distinct rows of the movie table as they were on a date."""
        valid = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
        return self.read().where(valid).select(*MOVIE_COLUMNS)
