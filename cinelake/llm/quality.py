"""Document quality from supervised subword embeddings.

A document is the average of learned vectors, one for each hashed character
n-gram and each hashed word and word pair in it, followed by a softmax over the
labels. The vectors are trained with stochastic gradient descent on a bounded
sample of labelled documents.

With two labels the softmax only needs one number per n-gram: its vector times
the difference of the two output rows. Scoring is therefore a table lookup and an
average over the whole text, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.frames import fresh_name, source, spread, with_results
from cinelake.llm.words import batches, combine, encode, hash_words

#: Hash buckets for n-grams, size of their vectors.
BUCKETS, WIDTH = 1 << 17, 12
#: At most about so many labelled documents are used for training, the same number for any corpus.
TRAINING_ROWS = 6_000
#: Passes over the sample; a small one is repeated until it gives so many steps.
PASSES, LEAST_STEPS, LEARNING_RATE = 6, 5_000, 0.4
#: Lengths in bytes of the character n-grams.
GRAM_SIZES = (3, 5)


def _features(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams, words and word pairs of some texts, and the text of each."""
    joined = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    text_at = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) + 1 for t in texts])
    buckets, owners = [], []
    for size in GRAM_SIZES:
        if len(joined) >= size:
            code = np.zeros(len(joined) - size + 1, dtype=np.uint32)
            for k in range(size):
                code = code * np.uint32(0x01000193) ^ joined[k : len(joined) - size + 1 + k]
            whole = text_at[: len(code)] == text_at[size - 1 :]
            code = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
            buckets.append(code[whole])
            owners.append(text_at[: len(code)][whole])
    words, _, starts = hash_words(texts)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(starts))
    pairs = combine([words[:-1], words[1:]])[owner[:-1] == owner[1:]] if len(words) > 1 else words[:0]
    for hashes, whose in ((words, owner), (pairs, owner[:-1][owner[:-1] == owner[1:]])):
        buckets.append((hashes % np.uint64(BUCKETS)).astype(np.uint32))
        owners.append(whose)
    return np.concatenate(buckets), np.concatenate(owners)


def _pieces(text: bytes, size: int = 1 << 19) -> list[bytes]:
    return [text[k : k + size] for k in range(0, len(text), size)] or [b""]


def train(texts: Sequence[str | None], labels: Sequence[int], seed: int = 7) -> np.ndarray:
    """Weights per bucket for label 1 against label 0, with the bias at the end."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
    output, bias = np.zeros((2, WIDTH), dtype=np.float32), np.zeros(2, dtype=np.float32)
    bags = []
    for text in texts:
        found, counts = np.unique(np.concatenate([_features([p])[0] for p in _pieces(encode(text))]), return_counts=True)
        bags.append((found, (counts / max(counts.sum(), 1)).astype(np.float32)))
    passes = max(PASSES, LEAST_STEPS // max(len(bags), 1))
    steps, step = passes * len(bags), 0
    for _ in range(passes):
        for k in rng.permutation(len(bags)):
            found, share = bags[k]
            rate = LEARNING_RATE * (1 - step / steps)
            step += 1
            hidden = share @ vectors[found]
            scores = output @ hidden + bias
            wrong = np.exp(scores - scores.max())
            wrong /= wrong.sum()
            wrong[labels[k]] -= 1
            back = wrong @ output
            output -= rate * np.outer(wrong, hidden)
            bias -= rate * wrong
            # Averaging makes the gradient of a single vector tiny; scaling by the bag's size restores it.
            vectors[found] -= (rate * min(len(found), 300)) * np.outer(share, back)
    return np.append(vectors @ (output[1] - output[0]), bias[1] - bias[0]).astype(np.float32)


def fit(labelled: DataFrame, text_col: str, label_col: str, order: Column, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Train on about ``rows`` labelled documents, picked by the hash of ``order``.

    Rows without a label of 0 or 1 are not used. Without any usable row, every
    document later scores 0.5. The sample is the same for the same input, and one
    task trains on it, so its size is bounded whatever the corpus size.
    """
    usable = labelled.where(F.col(label_col).isin(0, 1))
    count = usable.count()
    sample = usable.where(spread(order) <= rows / max(count, 1)).select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"), F.xxhash64(order, F.lit(1)).alias("at"))

    def learn(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["at", "label"])
        return pd.DataFrame({"weights": [train(frame["text"].tolist(), frame["label"].tolist()).tobytes()]})

    found = sample.groupBy().applyInPandas(learn, "weights binary").collect()
    return np.frombuffer(found[0]["weights"], dtype=np.float32) if found else np.zeros(BUCKETS + 1, dtype=np.float32)


def score(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: label 1 likelier) and ``predicted`` (1 from 0.5 on).

    Whole texts count. A null text is scored like an empty one, by the bias alone.
    All other columns stay; columns already named like the results are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def likely(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table, bias = shared.value[:-1], float(shared.value[-1])
        for texts in frames:
            data = [(k, p) for k, text in enumerate(texts) for p in _pieces(encode(text))]
            total, count = np.zeros(len(texts)), np.zeros(len(texts))
            for first, last in batches([p for _, p in data]):
                found, whose = _features([p for _, p in data[first:last]])
                rows = np.array([k for k, _ in data[first:last]])
                np.add.at(total, rows, np.bincount(whose, weights=table[found], minlength=last - first))
                np.add.at(count, rows, np.bincount(whose, minlength=last - first))
            yield pd.Series(1 / (1 + np.exp(-(total / np.maximum(count, 1) + bias))))

    name = fresh_name(docs, "likely")
    scored = docs.withColumn(name, likely(F.col(text_col)))
    return with_results(scored, {"score": F.col(name), "predicted": (F.col(name) >= 0.5).cast("int")}).drop(name)


def held_out(doc_id: Column) -> Column:
    """A fixed third of all ids that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def quality_model(spark: SparkSession, folder: str, docs: DataFrame) -> np.ndarray:
    """Weights learned from the quality labels of documents that are not held out."""
    labels = source(spark, folder, "labels").select(F.col("doc_id").alias("labelled"), F.col("quality").alias("label"))
    known = docs.select("doc_id", "text").join(labels, F.col("doc_id") == F.col("labelled")).where(~held_out(F.col("doc_id")))
    return fit(known, "text", "label", F.col("doc_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    docs = source(spark, folder, "documents")
    scored = score(docs, quality_model(spark, folder, docs))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
