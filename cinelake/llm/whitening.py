"""Embedding whitening: uncorrelated leading components of unit variance.

Embeddings are fitted on their distinct vectors, so that copies do not count twice.
Sums and the covariance are added up per task; only tables of the size of one
covariance matrix reach the driver, whatever the number of vectors. Spectrum slicing
finds the leading eigenvectors there, and every row is projected where it is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.frames import source, stored
from cinelake.llm.spectrum import leading_eigenvectors


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """(id, x): each component as floor(scale * c).

    Null vectors and those with a null, infinite or undefined component are left out.
    Of vectors of several lengths, those of the most common one stay (ties: the shorter).
    """
    numbers = F.transform(F.col(vector_col), lambda c: c.cast("double"))
    bad = F.exists(numbers, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    rows = vectors.where(F.col(vector_col).isNotNull() & ~bad & (F.size(vector_col) > 0))
    width = rows.agg(F.mode(F.size(vector_col), deterministic=True)).first()[0]
    return rows.where(F.size(vector_col) == F.lit(width)).select(F.col(id_col).alias("id"), F.transform(numbers, lambda c: F.floor(c * scale)).alias("x"))


def _total(rows: DataFrame, width: int, kind: str, measure) -> np.ndarray:
    """The sum over all vectors of ``measure``, which gives a table of ``width`` rows for some of them."""

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(measure(np.stack(frame["x"])) for frame in frames if len(frame))
        if isinstance(total, np.ndarray):
            yield pd.DataFrame({"row": np.arange(width), "sums": [t.tobytes() for t in total]})

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(s, dtype=kind) for s in frame["sums"])
        return pd.DataFrame({"row": frame["row"][:1], "sums": [total.tobytes()]})

    found = rows.mapInPandas(add, "row int, sums binary").groupBy("row").applyInPandas(merge, "row int, sums binary").collect()
    return np.stack([np.frombuffer(r["sums"], dtype=kind) for r in sorted(found, key=lambda r: r["row"])])


def whiten(rows: DataFrame, components: int = 4) -> DataFrame:
    """Whitened leading components of ``rows`` (id, x), as given by :func:`whole_vectors`.

    Returns (id, component, n, deviation, whitened, explained, identity_error): one row per
    vector and component. The fit covers the ``n`` distinct vectors. ``deviation`` is the
    squared length of n * x minus the vectors' sum, exact if it fits 64 bits, ``explained`` the
    component's share of the variance, and ``identity_error`` how far the covariance of the
    whitened fit vectors is from the identity. Directions without variance have no
    component, so one distinct vector, or none, gives no rows.
    """
    schema = f"id {rows.schema['id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    distinct = stored(rows.select("x").distinct(), "vectors")
    count, width = distinct.agg(F.count("*"), F.max(F.size("x"))).first()
    if not count:
        return rows.sparkSession.createDataFrame([], schema)
    # 64-bit sums may wrap around; n * x - sums is right all the same wherever it fits 64 bits itself.
    sums = _total(distinct, 1, "int64", lambda x: x.sum(axis=0, dtype=np.int64)[None])[0]

    def centred(x: np.ndarray) -> np.ndarray:
        return (count * x - sums) / count

    covariance = _total(distinct, width, "float64", lambda x: centred(x).T @ centred(x)) / count
    values, vectors = leading_eigenvectors((covariance + covariance.T) / 2, components)
    if not len(values):
        return rows.sparkSession.createDataFrame([], schema)
    onto = vectors.T / np.sqrt(values)
    explained = values / np.trace(covariance)
    found = _total(distinct, len(values), "float64", lambda x: (centred(x) @ onto).T @ (centred(x) @ onto)) / count
    error = float(np.abs(found - np.eye(len(values))).max())

    def project(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                x = np.stack(frame["x"])
                deviation = ((count * x - sums) ** 2).sum(axis=1)
                result = frame[["id"]].loc[frame.index.repeat(len(values))].reset_index(drop=True)
                yield result.assign(
                    component=np.tile(np.arange(1, len(values) + 1), len(x)), n=count, deviation=deviation.repeat(len(values)),
                    whitened=(centred(x) @ onto).ravel(), explained=np.tile(explained, len(x)), identity_error=error,
                )

    return rows.mapInPandas(project, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading whitened components of every embedding."""
    return whiten(whole_vectors(source(spark, folder, "embeddings"))).withColumnRenamed("id", "vec_id")
