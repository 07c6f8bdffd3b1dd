"""Phrase collocations, mined in shards and then counted exactly (SON partitioning).

A phrase that is frequent in the whole corpus is frequent, by a proportionally lower
bar, in at least one of its shards. So:

1. Texts are dealt into a few shards, and every shard is mined completely at the lower
   bar. Phrases are counted by hash here, dealt over tasks by ranges of hashes.
2. The phrases frequent in any shard are marked in one bit map of bounded size. A hash
   collision only adds a candidate.
3. A second pass over the texts counts the candidates as text and drops those below the
   bar for the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.frames import source, stored
from cinelake.llm.words import combine, encode, hash_words

SHARDS = 3
#: About so many characters of text give the phrases of one range of hashes, which one task counts.
RANGE_CHARS = 8_000_000
#: The bit map has at least one bit for 8 characters up to this size. Beyond it, ever more phrases that are no
#: candidates reach the exact count, which drops them.
MOST_BITS = 1 << 30
#: Bytes of text that are hashed together.
BATCH = 1 << 21
UNKNOWN = "und"
#: Signs that end a piece of text become line breaks, a tab becomes a space, A-Z become lower case.
_SIGNS = bytes(10 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))


class _Phrases:
    """All phrases of some texts: hashes by length, and their places."""

    def __init__(self, salts: list[int], texts: list[bytes], longest: int) -> None:
        words, self.where, starts = hash_words(texts)
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(starts))
        self.joined = b"\n".join(texts) + b"\n"
        self.letters = np.frombuffer(self.joined, dtype=np.uint8)
        piece = np.searchsorted(np.flatnonzero(self.letters == 10), self.where)
        #: For each length, the first words of its phrases and the phrases' hashes, which depend on the language.
        self.by_length: list[tuple[np.ndarray, np.ndarray]] = []
        first = np.arange(len(words))
        hashes = combine([np.array(salts, dtype=np.int64).view(np.uint64)[self.text_of], words])
        for length in range(1, longest + 1):
            if length > 1:
                inside = first + length - 1 < len(words)
                first, hashes = first[inside], hashes[inside]
                same = piece[first] == piece[first + length - 1]
                first, hashes = first[same], hashes[same]
                hashes = combine([hashes, words[first + length - 1]])
            self.by_length.append((first, hashes))

    def texts(self, first: np.ndarray, length: int) -> list[str]:
        """The phrases of this length that begin at the given words."""
        spaces = np.flatnonzero((self.letters == 32) | (self.letters == 10))
        ends = spaces[np.searchsorted(spaces, self.where[first + length - 1])]
        return [b" ".join(self.joined[a:b].split()).decode() for a, b in zip(self.where[first], ends, strict=True)]


def _batches(frames: Iterator[pd.DataFrame], longest: int) -> Iterator[tuple[list[str], _Phrases]]:
    """Languages and phrases of some megabytes of text at a time. A long text is cut between two pieces."""
    langs, salts, texts, size = [], [], [], 0
    for frame in frames:
        for lang, salt, text in zip(frame["lang"], frame["salt"], frame["text"], strict=True):
            data, at = encode(text).translate(_SIGNS), 0
            while at < len(data):
                cut = data.find(b"\n", at + BATCH)
                end = len(data) if cut < 0 else cut
                langs.append(lang)
                salts.append(salt)
                texts.append(data[at:end])
                size, at = size + end - at, end
                if size >= BATCH:
                    yield langs, _Phrases(salts, texts, longest)
                    langs, salts, texts, size = [], [], [], 0
    if texts:
        yield langs, _Phrases(salts, texts, longest)


def _summed(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values with the sum of their counts."""
    order = np.argsort(values)
    values, counts = values[order], counts[order]
    begins = np.flatnonzero(np.diff(values, prepend=values[:1] + 1))
    return values[begins], np.add.reduceat(counts, begins) if len(begins) else counts


def _candidates(texts: DataFrame, longest: int, least: int) -> np.ndarray:
    """A bit map, by the first bits of the hash, of the phrases that are frequent in some shard."""
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    range_bits = max(0, (chars // RANGE_CHARS).bit_length())
    map_bits = min(max(20, (chars // 8).bit_length()), MOST_BITS.bit_length() - 1)
    slice_bits = max(map_bits - range_bits, 3)
    lower_bar = -(-least // SHARDS)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = TaskContext.get().partitionId() % SHARDS
        for _, phrases in _batches(frames, longest):
            hashes = np.sort(np.concatenate([hashes for _, hashes in phrases.by_length]))
            begins = np.flatnonzero(np.diff(hashes, prepend=hashes[:1] + np.uint64(1)))
            times = np.diff(begins, append=len(hashes)).astype(np.uint32)
            hashes = hashes[begins] >> np.uint64(32 - range_bits)  # the range, then 32 bits
            edges = np.searchsorted(hashes, np.arange((1 << range_bits) + 1, dtype=np.uint64) << np.uint64(32))
            rows = []
            for at, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                if a < b:
                    values, often = hashes[a:b].astype("<u4"), times[a:b]
                    rows.append((at, shard, values[often == 1].tobytes(), values[often > 1].tobytes(), often[often > 1].tobytes()))
            yield pd.DataFrame(rows, columns=["range", "shard", "once", "repeated", "times"])

    def mine(frame: pd.DataFrame) -> pd.DataFrame:
        marks = np.zeros(1 << slice_bits, dtype=np.uint8)
        for _, rows in frame.groupby("shard"):
            once, repeated, times = (np.frombuffer(b"".join(rows[c]), dtype="<u4") for c in ("once", "repeated", "times"))
            values, counts = _summed(np.concatenate((once, repeated)), np.concatenate((np.ones(len(once), dtype=np.int64), times)))
            marks[values[counts >= lower_bar] >> np.uint32(32 - slice_bits)] = 1
        return pd.DataFrame({"range": frame["range"][:1], "marks": [np.packbits(marks, bitorder="little").tobytes()]})

    counted = texts.mapInPandas(count, "range int, shard int, once binary, repeated binary, times binary")
    bits = np.zeros((1 << range_bits, 1 << slice_bits >> 3), dtype=np.uint8)
    for row in counted.groupBy("range").applyInPandas(mine, "range int, marks binary").toLocalIterator():
        bits[row["range"]] = np.frombuffer(row["marks"], dtype=np.uint8)
    return bits.ravel()


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """(lang, phrase, length, count): every phrase of up to ``longest`` words that a language has ``least`` times.

    A-Z are lower-cased, texts end at ``.,;:!?`` and line breaks into pieces, and pieces at
    spaces and tabs into words. Phrases lie within a piece; overlapping ones count. A
    null language is ``und``. One more row for each language, with length 0 and an empty
    phrase, has the number of all its words. Other columns are not read.
    """
    texts = docs.where(F.col(text_col).isNotNull()).select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text"))
    texts = texts.withColumn("salt", F.xxhash64("lang"))
    candidates = texts.sparkSession.sparkContext.broadcast(_candidates(texts, longest, least))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = candidates.value
        shift = np.uint64(64 - (len(bits).bit_length() + 2))
        for langs, phrases in _batches(frames, longest):
            names = np.array(langs, dtype=object)
            totals = pd.Series(np.bincount(phrases.text_of, minlength=len(names))).groupby(names).sum()
            yield pd.DataFrame({"lang": totals.index, "phrase": "", "length": 0, "count": totals.to_numpy()})
            for length, (first, hashes) in enumerate(phrases.by_length, 1):
                place = hashes >> shift
                able = (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                _, at, times = np.unique(hashes[able], return_index=True, return_counts=True)
                first = first[able][at]
                if not len(first):
                    break  # no longer phrase can be frequent, either
                yield pd.DataFrame({"lang": names[phrases.text_of[first]], "phrase": phrases.texts(first, length), "length": length, "count": times})

    counts = texts.mapInPandas(count, "lang string, phrase string, length int, count long")
    return counts.groupBy("lang", "phrase", "length").agg(F.sum("count").alias("count")).where((F.col("count") >= least) | (F.col("length") == 0))


def _parts(words: Column, count: int, shortest: int) -> Column:
    """All phrases of ``shortest`` or more words that lie in one of ``count`` words, but not the whole."""
    spans = [(at, size) for size in range(shortest, count) for at in range(1, count - size + 2)]
    return F.array(*(F.array_join(F.slice(words, at, size), " ") for at, size in spans))


def collocations(counts: DataFrame, longest: int = 3, top: int = 2000, covered: int = 50) -> DataFrame:
    """The best ``top`` phrases of each language, by how much more often their parts meet than is usual.

    ``counts`` comes from :func:`frequent_phrases`. Cut after its first words, a phrase with count
    a and parts with counts l and r scores floor(1000000 * a * a / (l * r)); its lowest cut counts
    (ties: the first). A phrase goes if a longer frequent one that contains it has at least
    ``covered`` % of its count. Returns (lang, rank, phrase, a, l, r, n, score), ranked by score,
    a and phrase, where n is the number of the language's words.
    """
    words = F.split("phrase", " ")
    phrases = counts.where("length > 1").select("lang", "phrase", "length", F.col("count").alias("a"))
    for size in range(3, longest + 1):
        inside = phrases.where(F.col("length") == size).select("lang", F.explode(_parts(words, size, 2)).alias("part"), F.col("a").alias("longer"))
        inside = inside.groupBy(F.col("lang").alias("in_lang"), "part").agg(F.max("longer").alias("longer"))
        joined = phrases.join(inside, (F.col("lang") == F.col("in_lang")) & (F.col("phrase") == F.col("part")), "left")
        covering = F.greatest(F.col("covering"), F.col("longer")) if size > 3 else F.col("longer")
        phrases = joined.withColumn("covering", covering).drop("in_lang", "part", "longer")
    if longest > 2:
        phrases = phrases.where(F.coalesce(100 * F.col("covering") < covered * F.col("a"), F.lit(True)))

    cuts = phrases.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.array_join(F.slice(words, 1, F.col("k")), " "), "right": F.array_join(F.slice(words, F.col("k") + 1, F.size(words)), " ")})
    for side, name in (("left", "l"), ("right", "r")):
        known = counts.where("length > 0").select(F.col("lang").alias("known_lang"), F.col("phrase").alias("known"), F.col("count").alias(name))
        cuts = cuts.join(known, (F.col("lang") == F.col("known_lang")) & (F.col(side) == F.col("known"))).drop("known_lang", "known")
    a, left, right = (F.col(c).cast("decimal(15,0)") for c in ("a", "l", "r"))
    score = F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("length = 0").select("lang", F.col("count").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of the documents."""
    return collocations(stored(frequent_phrases(source(spark, folder, "documents")), "phrases"))
