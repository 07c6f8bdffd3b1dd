"""Token files against the tokenizers library, on texts made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cinelake.llm import rans
from cinelake.llm.token_files import WordEncoder, document_tokens, join_checksums, read_range, write_tokens

PIECES = ["The", "house's", "don't", "é", "é", "Straße", "ΣΑΣ", "İ", "日本", "😀", "12", "...", "!?", ",", "<|endoftext|>", "<|ENDOFTEXT|>", "<|x", "zzzzzzzz", "́", "_"]
SPACES = ["", " ", "  ", "\n", "\t", "\xa0", "\x85", "\x1c", " "]


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded(texts):
    tokenizer = Tokenizer.from_file(vocabulary())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def odd_text(rng, size):
    return "".join(rng.choice(PIECES) + rng.choice(SPACES) for _ in range(size))


def test_blocks_come_back_from_any_place():
    rng = np.random.default_rng(1)
    for size in (1, 1023, 1024, 5000, rans.CHECKPOINT + 3000):
        tokens = (rng.zipf(1.3, size) % 50_000).astype(np.uint32)
        table = rans.Table.from_bytes(rans.Table.of(tokens).to_bytes())
        block, slots = rans.encode_block(tokens, table), table.by_slot()
        for first, last in ((0, None), (size // 2, size // 2 + 1), (size - 1, size), (size, None), (min(size, rans.CHECKPOINT), size)):
            assert (rans.decode_block(block, table, slots, first, last) == tokens[first:last]).all()
        with pytest.raises(rans.DamagedBlockError):
            rans.decode_block(block[:-1] + bytes([block[-1] ^ 1]), table, slots)


def test_words_encode_like_whole_texts(monkeypatch):
    monkeypatch.setattr("cinelake.llm.token_files.PIECE_CHARS", 50)
    monkeypatch.setattr("cinelake.llm.token_files.REMEMBERED", 40)
    rng, encoder = random.Random(3), WordEncoder(vocabulary())
    texts = [odd_text(rng, rng.randint(0, 60)) for _ in range(500)]
    for text, ids in zip(texts, encoded(texts), strict=True):
        assert [int(i) for part in encoder.encode(text) for i in part] == ids


def test_accented_and_remembered_words_skip_the_slow_path(monkeypatch):
    monkeypatch.setattr("cinelake.llm.token_files.REMEMBERED", 8)
    words = ["Élève***", "straße", "naïf-", "ÿ_", "über(", "one", "two", "three", "Élève***"]
    expected, encoder = encoded(words), WordEncoder(vocabulary())
    monkeypatch.setattr(encoder, "_encode", None)
    assert [np.frombuffer(encoder[w], "<u4").tolist() for w in words] == expected
    assert len(encoder) <= 4 and encoder.before


def test_a_word_is_encoded_once_for_many_texts(monkeypatch):
    monkeypatch.setattr("cinelake.llm.token_files.REMEMBERED", 4)
    texts = ["One two, three: (four) x-1 five.", "", "Five six\xa0seven J\u030c eight! x-1 </s>"] * 50
    expected, encoder, seen = encoded(texts), WordEncoder(vocabulary()), []
    word = encoder._word
    monkeypatch.setattr(encoder, "_word", lambda w: seen.append(w) or word(w))
    assert [[int(i) for part in text for i in part] for text in encoder.encode_all(texts)] == expected
    assert len(seen) < 30


def test_texts_of_all_lengths_encode_like_whole_ones(monkeypatch):
    monkeypatch.setattr("cinelake.llm.token_files.PIECE_CHARS", 100)
    monkeypatch.setattr("cinelake.llm.token_files.REMEMBERED", 12)
    rng, encoder = random.Random(5), WordEncoder(vocabulary())
    texts = [odd_text(rng, rng.choice((0, 3, 20, 90))) for _ in range(500)]
    assert [[int(i) for part in text for i in part] for text in encoder.encode_all(texts)] == encoded(texts)


def test_checksums_join():
    a, b = b"some bytes", bytes(range(256)) * 5
    assert join_checksums(zlib.crc32(a), zlib.crc32(b), len(b)) == zlib.crc32(a + b)
    assert join_checksums(zlib.crc32(a), zlib.crc32(b""), 0) == zlib.crc32(a)


def test_files_hold_every_document_in_order(spark, scratch):
    rng = random.Random(4)
    texts = {k: odd_text(rng, rng.randint(0, 30)) for k in range(-5, 60)} | {70: None, 71: "", 72: "a b " * 3_000, 10**12: "a b " * 2_200_000}
    rows = [(k, t, 1) for k, t in texts.items()] + [(None, "last one", 1)]
    rng.shuffle(rows)
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string, part int"), scratch + "/tokens", vocabulary(), end_id=1)
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in document_tokens(spark, scratch + "/tokens").collect()}
    order = [*sorted(texts), None]
    whole, expected = [], {}
    for k, ids in zip(order, encoded([*(texts[k] for k in sorted(texts)), "last one"]), strict=True):
        expected[k] = (len(whole), len(ids) + 1, zlib.crc32(np.array([*ids, 1], dtype="<u4").tobytes()))
        whole += [*ids, 1]
    assert found == expected and len(whole) > rans.GROUP_TOKENS
    for first, last in ((0, 10), (rans.GROUP_TOKENS - 5, rans.GROUP_TOKENS + 9), (len(whole) - 3, len(whole) + 50)):
        pieces = sorted((r.position, r.tokens) for r in read_range(spark, scratch + "/tokens", first, last).collect())
        assert pieces[0][0] == first and [t for _, tokens in pieces for t in tokens] == whole[first:last]


def test_no_documents_give_no_tokens(spark, scratch):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), scratch + "/tokens", vocabulary(), end_id=1)
    assert document_tokens(spark, scratch + "/tokens").count() == 0
