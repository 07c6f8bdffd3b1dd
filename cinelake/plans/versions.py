"""Written tables that are updated in versions.

Parquet folders cannot be changed safely while they are read or when a job stops
half-way. So an update writes a new folder, and a marker written last makes it count.
What a stopped run has left without a marker is written again by the next one.

:class:`KeyedTable` is a table whose updates cost as much as the change: a version has
only the rows of keys that changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.sources.tables import read_or_empty

#: After so many versions the next one is written whole, so that readers open few folders.
MOST_VERSIONS = 50


class Versions:
    """Numbered folders under ``root`` and the markers of those that are complete."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def latest(self, most: int | None = None) -> Row | None:
        """(version, base, detail) of the last complete version, up to ``most``; it builds on the folders from ``base`` on."""
        marks = read_or_empty(self.spark, f"{self.root}/commits", "base int, detail string, version int")
        return marks.where(F.lit(most is None) | (F.col("version") <= F.lit(most))).orderBy(F.desc("version")).first()

    def path(self, kind: str, version: int) -> str:
        return f"{self.root}/{kind}-v{version}"

    def write(self, rows: DataFrame, kind: str, version: int) -> DataFrame:
        """Write one folder, replacing what a stopped run has left there, and read it back."""
        rows.write.mode("overwrite").parquet(self.path(kind, version))
        return self.spark.read.schema(rows.schema).parquet(self.path(kind, version))

    def read(self, kind: str, base: int, version: int, schema: str) -> DataFrame:
        """All rows of this kind in the folders from ``base`` to ``version``."""
        return self.spark.read.schema(schema).parquet(*(self.path(kind, v) for v in range(base, version + 1)))

    def commit(self, version: int, base: int, detail: object = "") -> None:
        """Write the marker that makes a version count."""
        mark = self.spark.range(1).select(F.lit(base).alias("base"), F.lit(str(detail)).alias("detail"), F.lit(version).alias("version"))
        mark.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(f"{self.root}/commits")


class KeyedTable:
    """A table at ``path`` that is updated by the values of one column.

    Several rows may share a key; they change together. Null is a key like any other.
    Earlier versions since the last whole one stay readable.
    """

    def __init__(self, spark: SparkSession, path: str, key: str) -> None:
        self.versions, self.key = Versions(spark, path), key
        self.spark = spark

    def version(self) -> int | None:
        found = self.versions.latest()
        return None if found is None else found.version

    def read(self, version: int | None = None) -> DataFrame:
        """The table as of its last version, or of an earlier one."""
        found = self.versions.latest(version)
        if found is None:
            raise ValueError(f"no complete version of a table at {self.versions.root}")
        whole = self.spark.read.parquet(self.versions.path("rows", found.base))
        if found.version > found.base:
            rows = self.versions.read("rows", found.base, found.version, whole.schema)
            newest = F.max("_version").over(Window.partitionBy(self.key))
            whole = rows.withColumn("_newest", newest).where("_version = _newest and not _gone").drop("_newest")
        return whole.drop("_version", "_gone")

    def _write(self, rows: DataFrame, gone: DataFrame | None, version: int, base: int) -> int:
        number = F.lit(version).alias("_version")
        marked = rows.select("*", number, F.lit(False).alias("_gone"))
        if gone is not None:
            empty = [F.col(c) if c == self.key else F.lit(None).cast(t).alias(c) for c, t in rows.dtypes]
            marked = marked.union(gone.select(*empty, number, F.lit(True).alias("_gone")))
        self.versions.write(marked, "rows", version)
        self.versions.commit(version, base)
        return version

    def replace(self, rows: DataFrame) -> int:
        """Write the whole table as a new version."""
        version = (self.version() if self.version() is not None else -1) + 1
        return self._write(rows, None, version, version)

    def update(self, keys: DataFrame, rows: DataFrame) -> int:
        """Replace all rows of the given distinct keys by ``rows``; a key without rows goes."""
        last = self.versions.latest()
        version = last.version + 1
        given = self.versions.write(rows, "given", version)
        if version - last.base >= MOST_VERSIONS:
            kept = self.read().join(keys.withColumnRenamed(self.key, "_key"), F.col(self.key).eqNullSafe(F.col("_key")), "left_anti")
            return self._write(kept.unionByName(given), None, version, version)
        held = given.select(F.col(self.key).alias("_key"))
        gone = keys.join(held, F.col(self.key).eqNullSafe(F.col("_key")), "left_anti")
        return self._write(given, gone, version, last.base)

    def merge(self, rows: DataFrame) -> int:
        """Make the table equal to ``rows``, writing only keys whose rows differ.

        Rows are compared on all columns, nulls being equal, and each copy of a repeated
        row counts. If nothing differs, there is no new version.
        """
        last = self.versions.latest()
        if last is None:
            return self.replace(rows)
        after = self.versions.write(rows, "merged", last.version + 1)
        both = after.withColumn("_rows", F.lit(1)).unionByName(self.read().withColumn("_rows", F.lit(-1)))
        differing = both.groupBy(*after.columns).agg(F.sum("_rows").alias("_rows")).where("_rows <> 0")
        keys = self.versions.write(differing.select(self.key).distinct(), "keys", last.version + 1)
        if keys.isEmpty():
            return last.version
        changed = after.join(keys.withColumnRenamed(self.key, "_key"), F.col(self.key).eqNullSafe(F.col("_key")), "left_semi")
        return self.update(keys, changed)
