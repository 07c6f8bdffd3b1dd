"""The eleven raw source tables: names, declared columns and readers.

Two independent sources feed the model. The film catalogue (``title_*``,
``name_basics``) arrives as tab-separated dumps in which every column is a
string and a missing value is the two characters ``\\N``. The ratings site
(``ml_*``, ``genome_*``) arrives typed. Readers always select columns by
name, never by position, so extra or reordered columns are harmless, and
cast each column to its declared type.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

STRING = "string"
BIGINT = "bigint"
DOUBLE = "double"
FLOAT = "float"

#: Declared columns of every source table, in their natural order.
SOURCE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "title_basics": [
        ("tconst", STRING),
        ("title_type", STRING),
        ("primary_title", STRING),
        ("original_title", STRING),
        ("is_adult", STRING),
        ("start_year", STRING),
        ("end_year", STRING),
        ("runtime_minutes", STRING),
        ("genres", STRING),
    ],
    "title_ratings": [("tconst", STRING), ("average_rating", STRING), ("num_votes", STRING)],
    "name_basics": [
        ("nconst", STRING),
        ("primary_name", STRING),
        ("birth_year", STRING),
        ("death_year", STRING),
        ("primary_profession", STRING),
        ("known_for_titles", STRING),
    ],
    "title_principals": [
        ("tconst", STRING),
        ("ordering", STRING),
        ("nconst", STRING),
        ("category", STRING),
        ("job", STRING),
        ("characters", STRING),
    ],
    "title_crew": [("tconst", STRING), ("directors", STRING), ("writers", STRING)],
    "ml_movies": [("movie_id", BIGINT), ("title", STRING), ("genres", STRING)],
    "ml_links": [("movie_id", BIGINT), ("imdb_id", STRING), ("tmdb_id", BIGINT)],
    "ml_ratings": [("user_id", BIGINT), ("movie_id", BIGINT), ("rating", DOUBLE), ("rated_at", BIGINT)],
    "ml_tags": [("user_id", BIGINT), ("movie_id", BIGINT), ("tag", STRING), ("tagged_at", BIGINT)],
    "genome_tags": [("tag_id", BIGINT), ("tag", STRING)],
    "genome_scores": [("movie_id", BIGINT), ("tag_id", BIGINT), ("relevance", FLOAT)],
}

#: Columns the model needs from each source; ``title_crew`` feeds nothing
#: and is optional.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "title_basics": ["tconst", "title_type", "primary_title", "is_adult", "start_year",
                     "runtime_minutes", "genres"],
    "title_ratings": ["tconst", "average_rating", "num_votes"],
    "name_basics": ["nconst", "primary_name", "birth_year", "death_year"],
    "title_principals": ["tconst", "nconst", "category"],
    "ml_movies": ["movie_id", "title", "genres"],
    "ml_links": ["movie_id", "imdb_id"],
    "ml_ratings": ["movie_id", "rating"],
    "ml_tags": ["movie_id", "tag", "tagged_at"],
    "genome_tags": ["tag_id", "tag"],
    "genome_scores": ["movie_id", "tag_id", "relevance"],
}

CATALOGUE_TABLES = ["title_basics", "title_ratings", "name_basics", "title_principals", "title_crew"]
SITE_TABLES = ["ml_movies", "ml_links", "ml_ratings", "ml_tags", "genome_tags", "genome_scores"]
OPTIONAL_TABLES = {"title_crew"}

#: Header names used by the original dump files, mapped to the column names
#: of this model. Readers accept either spelling.
DUMP_HEADER_NAMES: dict[str, str] = {
    "titleType": "title_type",
    "primaryTitle": "primary_title",
    "originalTitle": "original_title",
    "isAdult": "is_adult",
    "startYear": "start_year",
    "endYear": "end_year",
    "runtimeMinutes": "runtime_minutes",
    "averageRating": "average_rating",
    "numVotes": "num_votes",
    "primaryName": "primary_name",
    "birthYear": "birth_year",
    "deathYear": "death_year",
    "primaryProfession": "primary_profession",
    "knownForTitles": "known_for_titles",
    "movieId": "movie_id",
    "imdbId": "imdb_id",
    "tmdbId": "tmdb_id",
    "userId": "user_id",
    "tagId": "tag_id",
}

#: Dump file names of each source, as the two sources publish them. The
#: ``timestamp`` column of ratings and tags becomes ``rated_at`` and
#: ``tagged_at``.
DUMP_FILE_NAMES: dict[str, str] = {
    "title_basics": "title.basics.tsv.gz",
    "title_ratings": "title.ratings.tsv.gz",
    "name_basics": "name.basics.tsv.gz",
    "title_principals": "title.principals.tsv.gz",
    "title_crew": "title.crew.tsv.gz",
    "ml_movies": "movies.csv",
    "ml_links": "links.csv",
    "ml_ratings": "ratings.csv",
    "ml_tags": "tags.csv",
    "genome_tags": "genome-tags.csv",
    "genome_scores": "genome-scores.csv",
}

TIMESTAMP_COLUMN = {"ml_ratings": "rated_at", "ml_tags": "tagged_at"}


class MissingColumnsError(ValueError):
    """A source lacks columns that the model needs."""


def canonical_names(df: DataFrame, table: str) -> DataFrame:
    """Rename dump header names (``titleType``, ``movieId`` ...) to model names."""
    renames = {}
    for name in df.columns:
        target = DUMP_HEADER_NAMES.get(name)
        if name == "timestamp" and table in TIMESTAMP_COLUMN:
            target = TIMESTAMP_COLUMN[table]
        if target and target not in df.columns:
            renames[name] = target
    return df.withColumnsRenamed(renames) if renames else df


def missing_columns(df: DataFrame, table: str) -> list[str]:
    present = set(df.columns)
    return [c for c in REQUIRED_COLUMNS.get(table, []) if c not in present]


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns by name and cast them to declared types.

    Extra columns are dropped and order is normalised. A declared column the
    model does not need may be absent and becomes a typed null; a required
    one raises :class:`MissingColumnsError`.
    """
    df = canonical_names(df, table)
    missing = missing_columns(df, table)
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns: {', '.join(missing)}")
    present = set(df.columns)
    out = []
    for name, dtype in SOURCE_COLUMNS[table]:
        if name in present:
            c = F.col(name)
            if dict(df.dtypes)[name] != dtype:
                c = c.cast(dtype)
            out.append(c.alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*out)


def read_parquet_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read ``<root>/<table>.parquet`` and conform it to the declared columns."""
    return conform(spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet"), table)


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet table at ``path``; an empty one if nothing has been written there, or nothing complete."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@dataclass
class Sources:
    """Lazily opened raw source tables under one root folder.

    ``fmt`` is ``"parquet"`` for ``<root>/<table>.parquet`` files or
    ``"dumps"`` for the original tab- and comma-separated dump files (see
    :data:`DUMP_FILE_NAMES`). ``frames`` holds tables given directly, which
    take precedence over files; tests build small sources this way.
    """

    spark: SparkSession
    root: str | None = None
    fmt: str = "parquet"
    frames: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Sources":
        return cls(spark, None, "parquet", {k: conform(v, k) for k, v in frames.items()})

    def raw(self, table: str) -> DataFrame:
        """The table as stored, with header names normalised but not conformed."""
        if table in self.frames:
            return self.frames[table]
        if self.root is None:
            raise KeyError(f"no source table {table}")
        if self.fmt == "parquet":
            df = self.spark.read.parquet(f"{self.root.rstrip('/')}/{table}.parquet")
        elif self.fmt == "dumps":
            from cinelake.sources.dumps import read_dump

            df = read_dump(self.spark, f"{self.root.rstrip('/')}/{DUMP_FILE_NAMES[table]}", table)
        else:
            raise ValueError(f"unknown source format {self.fmt}")
        return canonical_names(df, table)

    def stored_columns(self, table: str) -> list[str]:
        """Column names as stored; those of dump files as the dump reader names them."""
        if table in self.frames or self.fmt != "parquet" or self.root is None:
            return self.raw(table).columns if table in self.frames or self.root is not None else []
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{table}.parquet").columns

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self.frames:
            self.frames[table] = conform(self.raw(table), table)
        return self.frames[table]
