"""Tokens, secrets, chats and learned models, on texts made up for the tests."""

from __future__ import annotations

import os
import random
import tempfile

from pyspark.sql import functions as F

from cinelake.llm import language, quality
from cinelake.llm.bpe import Codec, encode
from cinelake.llm.chat import maximal_conversations, render
from cinelake.llm.secrets import redact, scan

PIECES = ["'s", "'", "'t", "tell", "<|endoftext|>", " ", "  ", "\n", "\n\n", " ", "\xa0", "é", "日本", "😀", "12", "!!", "a", "the", "<|endof", "text|>", "zzzzzzzz"]


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_joined_parts_equal_the_whole():
    codec, rng = Codec(vocabulary()), random.Random(3)
    for _ in range(3_000):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randint(1, 120)))
        cuts = sorted(rng.randint(0, len(text)) for _ in range(3))
        parts = [codec.encode(text[a:b]) for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True)]
        assert codec.join_all(parts).tolist() == codec.encode(text).tolist()
        assert codec.decode(codec.encode(text).tolist()) == text


def test_long_texts_and_odd_rows_encode_whole(spark):
    long = "".join(random.Random(4).choices(PIECES, k=60_000))
    rows = [(1, long, "own"), (1, long, "own"), (2, None, "own"), (3, "", None), (4, "x" * 120_000, "own")]
    found = encode(spark.createDataFrame(rows, "doc_id long, text string, row string"), vocabulary()).collect()
    codec = Codec(vocabulary())
    assert len(found) == 5 and all(r.tokens == codec.encode(r.text or "").tolist() for r in found)


def test_secrets_are_scanned_once_and_found_everywhere(spark):
    # The keys and passwords are made up for the test.
    key = "AKIA" + "ABCDEFGH12345678"
    rows = [(1, f"é {key} token = 'abcdefgh12'"), (2, f"é {key} token = 'abcdefgh12'"), (3, None), (4, "password: short = abcdefghij"), (5, "f" * 40), (None, key)]
    ledger = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "ledger")
    versions = spark.createDataFrame(rows, "path long, text string")
    expected = {1: [("access", 2, 22), ("assign", 23, 42)], 2: [("access", 2, 22), ("assign", 23, 42)], 3: [], 4: [], 5: [("hex", 0, 40)], None: [("access", 0, 20)]}
    for _ in range(2):
        found = {r.path: [(s.kind, s.start, s.end) for s in r.spans] for r in scan(versions, ledger).collect()}
        assert found == expected
        assert spark.read.parquet(ledger).count() == 5 * 5  # five rules over five distinct texts, once
    clean = redact(versions.select(F.col("path").alias("doc_id"), "text"), ledger)
    assert {r.doc_id: r.text for r in clean.collect()} == {1: "é [SECRET] [SECRET]'", 2: "é [SECRET] [SECRET]'", 3: None, 4: rows[3][1], 5: "[SECRET]", None: "[SECRET]"}


def test_only_maximal_conversations_are_rendered(spark):
    # Chat turns made up for the test: 1 and 2 begin 3, 4 repeats 3, and 5 differs in a null.
    turns = [(c, t, "user", text) for c, texts in {1: "a", 2: "ab", 3: "abc", 4: "abc"}.items() for t, text in enumerate(texts)]
    turns += [(5, 0, "user", "a"), (5, 1, "user", None), (3, 1, "user", "b"), (None, 0, "user", "a"), (6, 5_000, None, "z"), (6, None, "user", "")]
    logged = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    kept = maximal_conversations(logged)
    assert sorted(r.conv_id for r in kept.collect()) == [3, 5, 6]
    texts = {(r.conv_id, r.n_turns): r.text for r in render(logged.join(kept, "conv_id", "left_semi")).collect()}
    assert texts[3, 3] == "<|user|>\na\n<|user|>\nb\n<|user|>\nc\n<|end|>"


def test_a_conversation_is_one_text_with_one_end(spark):
    # Chat turns made up for the test: 1 crosses a multiple of 1,000 and has turns without a number, 2 has no others.
    turns = [(1, t, "user", str(t)) for t in (2_000, 999, 1_000, 998)] + [(1, None, "user", "x"), (1, None, None, "y"), (2, None, "user", "z")]
    logged = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    numbered = "".join(f"<|user|>\n{t}\n" for t in (998, 999, 1_000, 2_000))
    whole = {1: f"{numbered}<|unknown|>\ny\n<|user|>\nx\n<|end|>", 2: "<|user|>\nz\n<|end|>"}
    assert sorted((r.conv_id, r.n_turns, r.text) for r in render(logged).collect()) == [(1, 6, whole[1]), (2, 1, whole[2])]
    parts = sorted((r.conv_id, r.part, r.text) for r in render(logged, part_chars=20).collect())
    assert len(parts) > 2 and {c: "".join(text for conv, _, text in parts if conv == c) for c in (1, 2)} == whole


def test_language_of_held_out_texts(spark):
    words = {"en": "the of and with house water", "de": "der und nicht straße wasser über", "fr": "le être garçon où eau maison"}
    rng = random.Random(2)
    rows = [(k, " ".join(rng.choices(words[lang].split(), k=30)), lang) for k, lang in enumerate(list(words) * 30)]
    model = language.fit(spark.createDataFrame(rows[:60], "doc_id long, text string, lang string"), F.col("doc_id"))
    tested = spark.createDataFrame(rows[60:] + [(900, None, "en"), (901, "12 !!", "en")], "doc_id long, text string, lang string")
    found = language.identify(tested, model).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 900 else "und") and 0 <= r.score <= 1 for r in found)


def test_texts_in_no_learned_language_are_rejected(spark):
    words = {"en": "the of and with house water", "de": "der und nicht straße wasser über"}
    rng = random.Random(2)
    rows = [(k, " ".join(rng.choices(words[lang].split(), k=30)), lang) for k, lang in enumerate(list(words) * 20)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id"))
    # The second text is gibberish made up for the test.
    strange = [(1, "vesi talo mutta kun hän olivat sitten järven"), (2, "qzx jvkw xxqj pfzk wqjx kzvq"), (3, rows[0][1])]
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(strange, "doc_id long, text string"), model).collect()}
    assert [found[k].lang_pred for k in (1, 2, 3)] == ["und", "und", "en"]
    assert all(r.lang_nearest in words and r.score > 0 for r in found.values())


def test_quality_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(k, " ".join(f"{rng.choice(['alpha', 'beta', 'gamma'])}{'!!' if k % 2 else ','}" for _ in range(25)), 1 - k % 2) for k in range(120)]
    weights = quality.fit(spark.createDataFrame(rows[:80], "doc_id long, text string, label int"), "text", "label", F.col("doc_id"))
    tested = spark.createDataFrame(rows[80:] + [(900, None, None)], "doc_id long, text string, score int")
    found = quality.score(tested, weights).collect()
    assert all(r.predicted == 1 - r.doc_id % 2 for r in found if r.doc_id < 900) and len(found) == 41
    nothing = quality.fit(spark.createDataFrame([], "doc_id long, text string, label int"), "text", "label", F.col("doc_id"))
    assert {r.score for r in quality.score(tested, nothing).collect()} == {0.5}


