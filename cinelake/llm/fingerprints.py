"""Fingerprints of texts that can be updated paragraph by paragraph.

A fingerprint is a wide vector: the sum, modulo 2^16, of a vector hashed from each
paragraph. The order of paragraphs therefore does not matter, and inserting or
deleting one adds or subtracts its vector without reading the rest of the text.

The first part of the vector sums strong digests of whole paragraphs and decides
equality. The second part sums small signed values hashed from the phrases of
each paragraph. Phrases that two texts share cancel in the difference of their
vectors, so its length tells how much they differ.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.frames import source
from cinelake.llm.words import batches, combine, encode, hash_words

#: Numbers of 16 bits from the paragraph digests, and from the phrases.
EXACT_LANES, PHRASE_LANES = 32, 256
#: Neighbouring documents are found within ranges of ids that hold about so many documents.
IDS_PER_RANGE = 20_000
#: From so many ranges on, they grow instead, so that their borders stay a short list.
MOST_RANGES = 20_000


def fingerprints(texts: Sequence[bytes]) -> np.ndarray:
    """One row of 16-bit numbers per text; the rows of paragraph sets add up."""
    result = np.zeros((len(texts), EXACT_LANES + PHRASE_LANES), dtype=np.uint16)
    for row, text in zip(result, texts, strict=True):
        if text:
            digests = b"".join(hashlib.blake2b(p).digest() for p in text.split(b"\n"))
            row[:EXACT_LANES] = np.frombuffer(digests, dtype="<u2").reshape(-1, EXACT_LANES).sum(axis=0, dtype=np.uint16)
    for first, last in batches(texts):
        words, where, starts = hash_words(texts[first:last])
        if not len(words):
            continue
        joined = np.frombuffer(b"\n".join(texts[first:last]) + b"\n", dtype=np.uint8)
        paragraph = np.searchsorted(np.flatnonzero(joined == 10), where)
        phrase = [words]
        for ahead in (1, 2):
            later = np.zeros_like(words)
            later[:-ahead] = np.where(paragraph[ahead:] == paragraph[:-ahead], words[ahead:], 0)
            phrase.append(later)
        phrases = combine(phrase)
        text_of = np.repeat(np.arange(last - first), np.diff(starts))
        lane = text_of * PHRASE_LANES + (phrases % np.uint64(PHRASE_LANES)).astype(np.int64)
        sign = 1.0 - 2.0 * (phrases >> np.uint64(63)).astype(np.float64)
        sums = np.bincount(lane, weights=sign, minlength=(last - first) * PHRASE_LANES)
        result[first:last, EXACT_LANES:] = sums.astype(np.int64).astype(np.uint16).reshape(-1, PHRASE_LANES)
    return result


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Row by row, from 0 (nothing in common) to 1 (equal): the estimated share of common phrases."""
    a, b = (x[:, EXACT_LANES:].view(np.int16).astype(np.float64) for x in (left, right))
    size = (a * a).sum(axis=1) + (b * b).sum(axis=1)
    common = 2 * (a * b).sum(axis=1) / np.maximum(size, 1)
    return np.where((left == right).all(axis=1), 1.0, np.clip(common, 0, 1))


def as_text(vectors: np.ndarray) -> list[str]:
    """Base64 of each fingerprint, lowest byte first."""
    return [base64.b64encode(v.astype("<u2").tobytes()).decode() for v in vectors]


def _edited(text: str, following: str) -> str:
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _borders(rows: DataFrame) -> list[int]:
    """Ids, largest first, that cut the rows into ranges of about ``IDS_PER_RANGE`` documents, however the ids lie."""
    ranges = min(rows.agg(F.count("id")).first()[0] // IDS_PER_RANGE + 1, MOST_RANGES)
    if ranges == 1:
        return []
    shares = [k / ranges for k in range(1, ranges)]
    # The accuracy keeps each border within a twentieth of a range.
    found = rows.agg(F.percentile_approx("id", shares, max(10_000, 20 * ranges))).first()[0]
    return sorted(set(found), reverse=True)


def _range_of(borders: list[int]) -> Column:
    """How many borders lie above the id, by binary search; null ids come after all ranges."""
    above = F.lit(borders).cast("array<long>")
    steps = F.lit([1 << k for k in reversed(range(len(borders).bit_length()))]).cast("array<int>")
    found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(above, at + step - 1) > F.col("id"), at + step).otherwise(at))
    return F.when(F.col("id").isNull(), len(borders) + 1).otherwise(found).cast("long")


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document, an edited form of it, and compare both with the next document.

    Documents follow each other by descending id, nulls last, equal ids by
    descending text, and the first follows the last. The edited form has the last half of a text
    replaced by the start of the next one. A null text counts as empty; a single
    document follows itself. Returns (id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next).

    Ids are cut into ranges of about as many documents, each handled in order by one task. A range also gets
    a copy of the first document of the range after it, so that every text moves
    once and no task sees more than its range.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    borders = _borders(rows)
    rows = rows.withColumn("part", _range_of(borders))  # range 0 has the largest ids

    firsts = rows.groupBy("part").agg(F.max(F.struct("id", "text")).alias("top"))  # one row per range
    final = rows.agg(F.max("part")).first()[0]
    before = F.coalesce(F.lag("part").over(Window.orderBy("part")), F.lit(final))
    heads = firsts.select(F.lit(None).cast("long").alias("id"), F.col("top.text").alias("text"), before.alias("part"), F.lit(1).alias("last"))
    dealt = rows.withColumn("last", F.lit(0)).unionByName(heads)
    # By range and not by hash, which would give some tasks several parts and others none.
    dealt = dealt.repartitionByRange(len(borders) + 2, "part").sortWithinPartitions("part", "last", F.col("id").desc_nulls_last(), F.col("text").desc())

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            for at in range(0, len(frame), 512):
                some = frame.iloc[at : at + 512]
                if held is not None:
                    some = pd.concat([held, some])
                held = some.iloc[-1:]
                if len(some) > 1:
                    yield _compared(some)

    return dealt.mapInPandas(
        compare,
        "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def _compared(rows: pd.DataFrame) -> pd.DataFrame:
    """Results for all rows but the last, which only serves as a next document."""
    texts = rows["text"].tolist()
    edited = [encode(_edited(a, b)) for a, b in zip(texts, texts[1:], strict=False)]
    own, changed = fingerprints([encode(t) for t in texts]), fingerprints(edited)
    result = pd.DataFrame(
        {
            "id": rows["id"].astype("Int64")[:-1].array,
            "n_chars": [len(t) for t in texts[:-1]],
            "edited_sha256": [hashlib.sha256(t).hexdigest() for t in edited],
            "fingerprint": as_text(own[:-1]),
            "edited_fingerprint": as_text(changed),
            "near_edited": likeness(own[:-1], changed),
            "near_next": likeness(own[:-1], own[1:]),
        }
    )
    return result[(rows["last"][:-1] == 0).to_numpy()]


def edit_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """How close each document's fingerprint is to an edited form's and to another document's."""
    return compare_with_next(source(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
