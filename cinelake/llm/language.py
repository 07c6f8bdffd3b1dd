"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed byte n-grams, weighted by how rare each n-gram
is among the corpus's training documents (TF-IDF) and scaled to length 1. Every
language has a few centroids, found by clustering a bounded sample of its
documents, so a language may hold several kinds of text. A text gets the language
of the centroid with the highest cosine, or none if even that one is too far: each
centroid learns from its own documents how far a text of its language can be.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.frames import fresh_name, source, spread, stored, with_results
from cinelake.llm.words import batches

BUCKETS = 1 << 12
GRAM_SIZES = (2, 3)
#: Centroids per language, and about how many documents of a language they are clustered from.
CENTROIDS, SAMPLE = 4, 600
#: A centroid reaches down to this share of the cosine that all but the farthest hundredth of its documents have.
REACH = 0.75
UNKNOWN = "und"
#: n-gram rarity, language of each centroid, centroids, and the least cosine that each accepts.
Model = tuple[np.ndarray, list[str], np.ndarray, np.ndarray]
_LETTER = re.compile(r"[^\W\d_]")
#: ASCII signs and digits say nothing about the language; they count as spaces.
_BLANK = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def _counts(texts: Sequence[str | None]) -> np.ndarray:
    """n-gram counts of whole texts, one row each."""
    data, owner = [], []
    for k, text in enumerate(texts):
        raw = b" " + (text or "").lower().encode("utf-8", "surrogatepass").translate(_BLANK)
        for at in range(0, len(raw), 1 << 19):
            data.append(raw[at : at + (1 << 19)])
            owner.append(k)
    total = np.zeros((len(texts), BUCKETS), dtype=np.float32)
    for first, last in batches(data):
        joined = np.frombuffer(b" ".join(data[first:last]) + b" ", dtype=np.uint8)
        row = np.repeat(np.arange(last - first, dtype=np.uint32), [len(d) + 1 for d in data[first:last]])
        for size in GRAM_SIZES:
            code = np.full(len(joined) - size + 1, size, dtype=np.uint32)
            for k in range(size):
                code = code * np.uint32(0x01000193) ^ joined[k : len(joined) - size + 1 + k]
            cell = row[: len(code)] * np.uint32(BUCKETS) + ((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1))
            found = np.bincount(cell, minlength=(last - first) * BUCKETS).reshape(-1, BUCKETS)
            np.add.at(total, np.array(owner[first:last]), found)
    return total


def _vectors(texts: Sequence[str | None], rarity: np.ndarray) -> np.ndarray:
    weighted = np.log1p(_counts(texts)) * rarity
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def _rarity(known: DataFrame) -> tuple[np.ndarray, DataFrame]:
    """How rare each bucket's n-grams are over all given texts, and the texts per language.

    Document frequencies are averaged over languages, so that the most common
    language's own n-grams do not pass for uninformative ones.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                total = seen.setdefault(lang, np.zeros(BUCKETS + 1, dtype=np.int64))
                for at in range(0, len(texts), 256):
                    some = texts.iloc[at : at + 256].tolist()
                    total += np.append((_counts(some) > 0).sum(axis=0), len(some))
        for lang, total in seen.items():
            yield pd.DataFrame({"lang": lang, "bucket": np.arange(BUCKETS + 1), "texts": total})

    counts = known.select("lang", "text").mapInPandas(count, "lang string, bucket int, texts long").groupBy("lang", "bucket").agg(F.sum("texts").alias("texts"))
    counts = stored(counts, "grams")  # read twice below, counted once
    sizes = counts.where(F.col("bucket") == BUCKETS).select(F.col("lang").alias("language"), F.col("texts").alias("all"))
    shares = counts.join(sizes, F.col("lang") == F.col("language")).groupBy("bucket").agg(F.avg(F.col("texts") / F.col("all")).alias("share")).toPandas()
    table = np.ones(BUCKETS + 1)
    table[shares["bucket"]] = shares["share"]
    return (np.log(1 / (table[:-1] + 1e-4)) + 0.05).astype(np.float32), sizes


def _cluster(vectors: np.ndarray, wanted: int) -> np.ndarray:
    """Spherical k-means from evenly spread starting points.

    Small clusters go: they are mostly documents labelled with a wrong language.
    """
    centres = vectors[np.linspace(0, len(vectors) - 1, min(wanted, len(vectors))).astype(int)]
    for _ in range(10):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k] for k in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    sizes = np.bincount((vectors @ centres.T).argmax(axis=1), minlength=len(centres))
    return centres[sizes >= min(sizes.max(), len(vectors) / (2 * wanted))]


def _least_cosine(members: np.ndarray) -> float:
    """The cosine below which a text is too far from the centroid of these documents.

    Each is compared with the centre of the others, as new texts have no part in it
    either. A single document tells no distance, so its centroid takes every text.
    """
    if len(members) < 2:
        return 0.0
    total = members.sum(axis=0, dtype=np.float64)
    along = members @ total
    cosines = (along - 1) / np.sqrt(np.maximum(total @ total - 2 * along + 1, 1e-9))
    return max(REACH * float(np.quantile(cosines, 0.01)), 0.0)


def fit(known: DataFrame, order: Column, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Learn a model from labelled texts.

    Rarity counts all given texts. Centroids come from about ``SAMPLE`` documents a
    language, picked by the hash of ``order``, and each language is clustered by a
    task of its own. Rows with a null text or language are not used.
    """
    usable = known.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), spread(order).alias("at")).dropna(subset=["text", "lang"])
    rarity, sizes = _rarity(usable)
    # One row a language, far smaller than the centroids that the driver holds anyway. Sent to all tasks, it lets them
    # pick the sample where they read, so that only the sample moves and no language gathers in one task.
    chosen = usable.join(F.broadcast(sizes), F.col("lang") == F.col("language")).where(F.col("at") * F.col("all") <= SAMPLE)

    def learn(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["at", "text"])
        vectors = _vectors(frame["text"].tolist(), rarity)
        centres = _cluster(vectors, CENTROIDS)
        nearest = (vectors @ centres.T).argmax(axis=1)
        least = [_least_cosine(vectors[nearest == k]) for k in range(len(centres))]
        return pd.DataFrame({"lang": frame["lang"].iloc[0], "centre": [c.astype(np.float32).tobytes() for c in centres], "least": least})

    found = chosen.select("text", "lang", "at").groupBy("lang").applyInPandas(learn, "lang string, centre binary, least double").toPandas()
    found = found.sort_values(["lang", "centre"])
    centres = np.frombuffer(b"".join(found["centre"]), dtype=np.float32).reshape(-1, BUCKETS)
    return rarity, found["lang"].tolist(), centres, found["least"].to_numpy(dtype=np.float64)


def identify(docs: DataFrame, model: Model, text_col: str = "text", least: float | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score``, the cosine with the nearest centroid (0 to 1), and ``lang_nearest``.

    ``lang_nearest`` is the language of that centroid, however far it is. ``lang_pred``
    is the same, or ``und`` for a text whose cosine is below the least that the
    centroid has learned to accept, or below ``least`` if given. Both are ``und`` with
    score 0 for a null text, one without a letter, and any text when nothing was
    learned. Equal cosines go to the first language by name. Other columns stay;
    columns already named like the results are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, nearest string")
    def nearest(frames: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        rarity, languages, centres, learned = shared.value
        names = np.array([*languages, UNKNOWN], dtype=object)
        bounds = np.append(learned, 0.0) if least is None else np.full(len(names), least)
        for texts in frames:
            parts = []
            for at in range(0, len(texts), 256):
                some = texts.iloc[at : at + 256].tolist()
                worded = np.array([bool(t and _LETTER.search(t)) for t in some]) & bool(languages)
                cosine = _vectors(some, rarity) @ centres.T if languages else np.zeros((len(some), 1))
                best = cosine.argmax(axis=1)
                score = np.where(worded, np.clip(cosine.max(axis=1), 0, 1), 0.0)
                near, accepted = (names[np.where(which, best, len(languages))] for which in (worded, worded & (score >= bounds[best])))
                parts.append(pd.DataFrame({"lang": accepted, "score": score, "nearest": near}))
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"lang": [], "score": [], "nearest": []})

    name = fresh_name(docs, "nearest")
    found = docs.withColumn(name, nearest(F.col(text_col)))
    return with_results(found, {"lang_pred": F.col(name)["lang"], "score": F.col(name)["score"], "lang_nearest": F.col(name)["nearest"]}).drop(name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones.

    ``lang_pred`` is the nearest language; ``lang_accepted`` is ``und`` where even that is too far.
    """
    docs = source(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit(docs.where(~held_out), F.col("doc_id"))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang_nearest").alias("lang_pred"), "score", F.col("lang_pred").alias("lang_accepted"))
