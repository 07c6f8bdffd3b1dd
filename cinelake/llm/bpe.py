"""Byte-pair encoding of texts of any length, and decoding.

Long texts are cut into parts that different tasks encode at the same time. A cut
may fall anywhere, even inside a word, so neighbouring results are then joined in a
tree: the tokens around a cut are encoded again in a window that grows until its
first and its last token are the ones that both sides already had. A sequence of
tokens is the encoding of its text exactly if each neighbouring pair is, so the
joined tokens equal those of the whole text encoded at once.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.frames import fresh_name, source, with_results

#: Splits a text before pairs are merged; belongs to the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
#: Texts with more characters are encoded in parts of this size.
PART_CHARS = 50_000
#: Tokens on each side of a cut in the first window; covers the longest special token.
WINDOW = 16

#: Python takes four signs for white space that the split pattern does not.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{20000,}")

_codecs: dict[str, Codec] = {}


class Codec:
    """A vocabulary with its merges: text to token ids and back."""

    def __init__(self, vocabulary: str) -> None:
        with open(vocabulary, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)

    @staticmethod
    def named(file: str) -> Codec:
        """The vocabulary file of this name that the job sent to its tasks; loaded once a worker."""
        if file not in _codecs:
            _codecs[file] = Codec(SparkFiles.get(file))
        return _codecs[file]

    def encode(self, text: str) -> np.ndarray:
        """All token ids. Very long white space, which the split pattern cannot take, is cut as the pattern would."""
        parts, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() if run.end() == len(text) else run.end() - 1  # the last one goes with what follows
            parts.append(self.encoding.encode_to_numpy(text[at : run.start()], allowed_special="all"))
            parts.append(np.array(self.encoding._encode_single_piece(text[run.start() : end]), dtype=np.uint32))
            at = end
        parts.append(self.encoding.encode_to_numpy(text[at:], allowed_special="all"))
        return np.concatenate(parts)

    def bytes_of(self, ids: Sequence[int]) -> bytes:
        return self.encoding.decode_bytes(ids)

    def decode(self, ids: Sequence[int]) -> str:
        return self.bytes_of(ids).decode("utf-8", errors="replace")

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The encoding of two texts written one after the other."""
        if not len(left) or not len(right):
            return np.concatenate((left, right))
        reach = WINDOW
        while True:
            start, end = max(len(left) - reach, 0), min(reach, len(right))
            before, after = self.bytes_of(left[start:]), self.bytes_of(right[:end])
            if _continues(before) or (end < len(right) and _continues(self.bytes_of(right[end : end + 1]))):
                reach += 1  # a character's bytes may lie in a few tokens; the window must not begin or end inside one
                continue
            reach *= 2
            if end < len(right) and after.decode("utf-8", "ignore")[-1:].isspace():
                continue  # white space is split by what follows
            window = self.encode((before + after).decode("utf-8", "surrogatepass"))
            if (start == 0 or window[0] == left[start]) and (end == len(right) or window[-1] == right[end - 1]):
                return np.concatenate((left[:start], window, right[end:]))

    def join_all(self, parts: Sequence[np.ndarray]) -> np.ndarray:
        """Join neighbours pairwise until one encoding is left."""
        parts = list(parts)
        while len(parts) > 1:
            pairs = [self.join(a, b) for a, b in zip(parts[::2], parts[1::2], strict=False)]
            parts = pairs + parts[2 * len(pairs) :]
        return parts[0]


def _continues(data: bytes) -> bool:
    """Whether the first byte belongs to a character that began before it."""
    return data[0] & 0xC0 == 0x80


def encode(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """Add ``tokens``, the token ids of each whole text; a null text counts as empty.

    ``vocabulary`` is the path of a file of byte-pair ranks that the session's driver
    can read. Special tokens written in a text become their ids. Other columns stay; a
    column already named ``tokens`` is replaced.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(vocabulary)
    file = os.path.basename(vocabulary)
    long = F.coalesce(F.length(text_col) > PART_CHARS, F.lit(False))

    @F.pandas_udf("array<int>")
    def ids(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = Codec.named(file)
        for texts in frames:
            yield pd.Series([codec.encode(t or "").astype(np.int32) for t in texts], dtype=object)

    short = with_results(docs.where(~long), {"tokens": ids(F.col(text_col))})

    # The checkpoint fixes the row numbers, so a part always finds its text again, whatever is lost meanwhile.
    row = fresh_name(docs, "row")
    rest = docs.where(long).withColumn(row, F.monotonically_increasing_id()).checkpoint()
    cuts = F.sequence(F.lit(0), F.floor((F.length(text_col) - 1) / PART_CHARS).cast("int"))
    parts = rest.select(row, F.col(text_col).alias("text"), F.explode(cuts).alias("part"))
    parts = parts.select(F.col(row).alias("row"), "part", F.substring("text", F.col("part") * PART_CHARS + 1, F.lit(PART_CHARS)).alias("text"))
    parts = parts.repartition("row", "part").select("row", "part", ids("text").alias("tokens"))

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        tokens = Codec.named(file).join_all([t.astype(np.uint32) for t in frame.sort_values("part")["tokens"]])
        return pd.DataFrame({"row": frame["row"][:1], "joined": [tokens.astype(np.int32)]})

    ids_of, whole = fresh_name(docs, "ids_of"), fresh_name(docs, "whole")
    joined = parts.groupBy("row").applyInPandas(join, "row long, joined array<int>").toDF(ids_of, whole)
    texts = rest.join(joined, F.col(row) == F.col(ids_of))
    return short.unionByName(with_results(texts, {"tokens": F.col(whole)}).drop(row, ids_of, whole))


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Replace ``tokens`` by their number, the digest of the ids and that of the decoded text."""
    docs.sparkSession.sparkContext.addFile(vocabulary)
    file = os.path.basename(vocabulary)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(frames: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = Codec.named(file)
        names = [str(k) for k in range(codec.encoding.max_token_value + 1)]
        for rows in frames:
            made = []
            for tokens in rows:
                ids = tokens.tolist()
                listed = ",".join([names[k] for k in ids]).encode()
                decoded = codec.decode(ids).encode()
                made.append((len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            yield pd.DataFrame(made, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    name = fresh_name(docs, "digest")
    found = docs.withColumn(name, digest("tokens"))
    return with_results(found, {c: F.col(name)[c] for c in ("n_tokens", "ids_sha256", "decoded_sha256")}).drop(name, "tokens")


def tokenized_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of every document; ``tokenizers`` defaults to TOKENIZER_DIR."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_digests(encode(source(spark, folder, "documents").select("doc_id", "text"), vocabulary).drop("text"), vocabulary)
