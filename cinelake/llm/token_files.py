"""Training tokens in compressed files, written and read by all tasks in parallel.

Documents are put in order, encoded and written as one long row of token ids with an
end id after each document. A file row holds up to ``rans.GROUP_TOKENS`` ids: one
frequency table, the blocks that share it, and which documents the ids belong to. Rows
are independent, so a reader may take any of them, and any block from any checkpoint.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from cinelake.llm import rans
from cinelake.llm.frames import source
from cinelake.session import new_work_dir

#: Words whose ids a worker remembers, at most, of letters and of others, and the longest of them; common words are encoded once, not millions of times.
REMEMBERED, LONGEST = 600_000, 40
#: Texts are split into words about so many characters at a time.
PIECE_CHARS = 1 << 22
#: White space of the vocabulary; Python takes four more signs for it.
_SPACE = re.compile(r"[^\S\x1c-\x1f]")
#: Letters, accented ones in one sign each, then signs of ASCII but the apostrophe, which may join letters in a token.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN = re.compile(rf"([{_LETTERS}]*)([!-&(-/:-@\[-`{{-~]*)")

GROUP_SCHEMA = (
    "part int, start long, tokens int, first_document long, doc_ids array<long>, lengths array<int>, "
    "table binary, blocks array<binary>"
)


class WordEncoder(dict):
    """Token ids, as little-endian 32-bit numbers, of texts under a vocabulary that drops white space.

    No token spans white space, so a text's ids are those of its words in a row. Words
    of letters, nearly all, are looked up and encoded many at a time, in columns. The
    dictionary holds other words met so far and encodes a missing one on access. When it
    is full, it starts anew, but takes words back from before as they occur again.
    """

    _loaded: dict[str, WordEncoder] = {}

    def __init__(self, vocabulary: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.before: dict[str, bytes] = {}
        # Small letters alone, or signs alone, need no rules of the vocabulary but its merges.
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        suffix = self.merges.model.end_of_word_suffix
        self.ends_word[[k for token, k in self.merges.get_vocab().items() if token.endswith(suffix)]] = True
        # Words of small letters, and the ids of each.
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        special = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        signs = "".join(sign for sign in string.punctuation if sign != "'" and sign not in special)
        self.word_end = f"([{_LETTERS}])([{re.escape(signs)}])"

    @classmethod
    def named(cls, file: str) -> WordEncoder:
        """The vocabulary file of this name that the job sent to its tasks; loaded once a worker."""
        if file not in cls._loaded:
            cls._loaded[file] = cls(SparkFiles.get(file))
        return cls._loaded[file]

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _word(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if not plain:
            parts = _SPACE.split(word)
            return b"".join([self[part] for part in parts]) if len(parts) > 1 else self._encode(word)
        letters, signs = plain.groups()
        small = letters.lower()
        if letters and signs:  # never in one token
            return self[small] + self[signs]
        if small != letters:
            return self[small]
        return np.array(self.merges.encode(word).ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.before.get(word) or self._word(word)
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED // 2:
                self.before = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where the ids of these words of small letters stand in ``ids``; those of all new words are added at once."""
        places = pc.index_in(words, self.words)
        new = words.filter(pc.is_null(places)).dictionary_encode()
        if len(self.words) + len(new.dictionary) > REMEMBERED and len(self.words):
            self.words, self.ids = self.words[:0], self.ids[:0]
            return self._places(words)
        places = places.fill_null(-1).to_numpy().copy()
        if len(new):
            places[places < 0] = len(self.words) + new.indices.to_numpy()
            text = " ".join(new.dictionary.to_numpy(zero_copy_only=False))
            ids = np.array(self.merges.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = ids.itemsize * (np.flatnonzero(self.ends_word[ids]) + 1)
            buffers = [None, pa.py_buffer(np.concatenate(([0], ends))), pa.py_buffer(ids)]
            self.ids = pa.concat_arrays([self.ids, pa.Array.from_buffers(self.ids.type, len(ends), buffers)])
            self.words = pa.concat_arrays([self.words, new.dictionary])
        return places

    def _encode_short(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; however often a word occurs in them, it is looked up once."""
        cut = pc.replace_substring_regex(pa.array(texts, pa.large_string()), self.word_end, r"\1 \2")
        words = pc.ascii_split_whitespace(cut)
        found = words.flatten().dictionary_encode()
        plain = pc.match_substring_regex(found.dictionary, f"^[{_LETTERS}]{{1,{LONGEST}}}$")
        others = [self[word] for word in found.dictionary.filter(pc.invert(plain)).to_numpy(zero_copy_only=False)]
        places = np.empty(len(plain), dtype=np.int64)
        mask = plain.to_numpy(zero_copy_only=False)
        places[mask] = self._places(pc.utf8_lower(found.dictionary.filter(plain)))
        places[~mask] = len(self.ids) + np.arange(len(others))
        ids = pa.concat_arrays([self.ids, pa.array(others, self.ids.type)]).take(pa.array(places[found.indices]))
        joined = pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), pa.scalar(b"", ids.type))
        return [np.frombuffer(data, dtype="<u4") for data in joined.to_numpy(zero_copy_only=False)]

    def encode(self, text: str) -> Iterator[np.ndarray]:
        """The ids of a whole text, in arrays of bounded size."""
        at = 0
        while at < len(text):
            end = len(text)
            if end - at > PIECE_CHARS:
                space = _SPACE.search(text, at + PIECE_CHARS)
                end = space.start() if space else end
            yield from self._encode_short([text[at:end]])
            at = end

    def encode_all(self, texts: Iterable[str]) -> Iterator[Iterable[np.ndarray]]:
        """What ``encode`` gives for each text; short texts are encoded together."""
        short: list[str] = []
        size = 0
        for text in texts:
            size += len(text)
            if size > PIECE_CHARS:
                yield from ([ids] for ids in self._encode_short(short))
                short, size = [], len(text)
            if len(text) > PIECE_CHARS:
                yield self.encode(text)
                size = 0
            else:
                short.append(text)
        yield from ([ids] for ids in self._encode_short(short))


class _Group:
    """Tokens on their way into one file row."""

    def __init__(self, part: int, start: int, first_document: int) -> None:
        self.part, self.start, self.first_document = part, start, first_document
        self.tokens: list[np.ndarray] = []
        self.doc_ids: list[int | None] = []
        self.lengths: list[int] = []

    def row(self) -> pd.DataFrame:
        tokens = np.concatenate(self.tokens)
        table = rans.Table.of(tokens)
        blocks = [rans.encode_block(tokens[k : k + rans.BLOCK_TOKENS], table) for k in range(0, len(tokens), rans.BLOCK_TOKENS)]
        row = (self.part, self.start, len(tokens), self.first_document, self.doc_ids, self.lengths, table.to_bytes(), blocks)
        return pd.DataFrame([row], columns=[c.split()[0] for c in GROUP_SCHEMA.split(", ")])


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts and write their ids to a new folder, in ascending order of ``id_col``.

    ``end_id`` follows each document. A null text counts as empty. Null ids come last, and
    rows that share an id are separate documents, in the order of their texts' hashes.
    ``vocabulary`` is a file of the tokenizers library, readable by the session's driver,
    whose tokens never span white space and which marks those that end a word. Other
    columns are not read.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    file = os.path.basename(vocabulary)
    order = [F.col("id").asc_nulls_last(), F.col("tie")]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text")).repartitionByRange(*order).sortWithinPartitions(*order, "text")

    def groups(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, group, document, size = WordEncoder.named(file), None, -1, 0
        end = np.array([end_id], dtype="<u4")
        for frame in frames:
            ids = frame["id"].astype("Int64")
            for part, doc_id, pieces in zip(frame["part"], ids, encoder.encode_all(frame["text"]), strict=True):
                document, begun = document + 1, False
                for tokens in (*pieces, end):
                    while len(tokens):
                        if group is None:
                            group, begun = _Group(part, size, document), False
                        if not begun:
                            group.doc_ids.append(None if doc_id is pd.NA else doc_id)
                            group.lengths.append(0)
                            begun = True
                        some = tokens[: rans.GROUP_TOKENS - (size - group.start)]
                        group.tokens.append(some)
                        group.lengths[-1] += len(some)
                        size, tokens = size + len(some), tokens[len(some) :]
                        if size - group.start == rans.GROUP_TOKENS:
                            yield group.row()
                            group = None
        if group:
            yield group.row()

    rows.select(F.spark_partition_id().alias("part"), "id", "text").mapInPandas(groups, GROUP_SCHEMA).write.parquet(path)


def _part_starts(files: DataFrame) -> DataFrame:
    """(at_part, before): how many ids lie before each part; one row for each written partition."""
    sizes = files.groupBy(F.col("part").alias("at_part")).agg(F.sum("tokens").alias("size"))
    earlier = Window.orderBy("at_part").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("at_part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))


def read_range(spark: SparkSession, path: str, first: int, last: int) -> DataFrame:
    """(position, tokens): the ids at places ``first`` to ``last`` (exclusive) of the whole row, in pieces.

    Only blocks that overlap the range are decoded, each from the checkpoint before it.
    """
    files = spark.read.schema(GROUP_SCHEMA).parquet(path)
    placed = files.select("part", "start", "tokens", "table", "blocks").join(_part_starts(files), F.col("part") == F.col("at_part"))
    position = F.col("before") + F.col("start")
    wanted = placed.where((position < last) & (position + F.col("tokens") > first)).select(position.alias("position"), "table", "blocks")

    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for position, data, blocks in zip(frame["position"], frame["table"], frame["blocks"], strict=True):
                table = rans.Table.from_bytes(data)
                slots = table.by_slot()
                for at, block in zip(range(position, last, rans.BLOCK_TOKENS), blocks, strict=False):
                    tokens = rans.decode_block(block, table, slots, max(first - at, 0), last - at)
                    if len(tokens):
                        yield pd.DataFrame({"position": [max(first, at)], "tokens": [tokens.astype(np.int64)]})

    return wanted.mapInPandas(decode, "position long, tokens array<long>")


def join_checksums(first: int, second: int, size: int) -> int:
    """The CRC-32 of two byte strings in a row, from that of each and the ``size`` of the second."""

    def times(a: int, b: int) -> int:  # product of two polynomials modulo the checksum's; the highest bit is x^0
        product = 0
        while a:
            if a & 0x80000000:
                product ^= b
            a = (a << 1) & 0xFFFFFFFF
            b = b >> 1 ^ (0xEDB88320 if b & 1 else 0)
        return product

    shift, power = 0x80000000, 0x00800000  # 1 and x^8, the effect of one more byte
    while size:
        if size & 1:
            shift = times(shift, power)
        power, size = times(power, power), size >> 1
    return times(shift, first) ^ second


def document_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from the ids in the files.

    ``start`` is the number of ids before the document, ``n_tokens`` counts its end id, and
    the checksum covers its ids as little-endian 32-bit numbers. A document that lies
    in several file rows is checked in pieces, by as many tasks.
    """
    files = spark.read.schema(GROUP_SCHEMA).parquet(path)

    def check(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                table = rans.Table.from_bytes(row.table)
                slots = table.by_slot()
                data = np.concatenate([rans.decode_block(b, table, slots) for b in row.blocks]).astype("<u4").tobytes()
                ends = np.cumsum(row.lengths, dtype=np.int64)
                starts = ends - row.lengths
                yield pd.DataFrame(
                    {
                        "part": row.part,
                        "document": np.arange(len(ends)) + row.first_document,
                        "doc_id": pd.array(row.doc_ids, dtype="Int64") if len(ends) else [],
                        "start": starts + row.start,
                        "size": ends - starts,
                        "crc": [zlib.crc32(memoryview(data)[4 * a : 4 * b]) for a, b in zip(starts, ends, strict=True)],
                    }
                )

    pieces = files.mapInPandas(check, "part int, document long, doc_id long, start long, size long, crc long")
    whole = pieces.groupBy("part", "document").agg(
        F.first("doc_id").alias("doc_id"), F.min("start").alias("start"), F.sum("size").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("start", "size", "crc"))).alias("pieces"),
    )

    @F.pandas_udf("long")
    def joined(rows: pd.Series) -> pd.Series:
        result = []
        for pieces in rows:
            crc = pieces[0]["crc"]
            for piece in pieces[1:]:
                crc = join_checksums(crc, piece["crc"], 4 * piece["size"])
            result.append(crc)
        return pd.Series(result, dtype="int64")

    placed = whole.join(_part_starts(files), F.col("part") == F.col("at_part"))
    return placed.select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", joined("pieces").alias("ids_crc32"))


def document_token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files and report where each lies; ``tokenizers`` defaults to TOKENIZER_DIR."""
    path = new_work_dir(spark, "tokens")
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(source(spark, folder, "documents"), path, vocabulary, end_id=1)
    return document_tokens(spark, path)
