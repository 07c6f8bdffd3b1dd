"""Whole jobs over the odd tables against plain Python, and over tables without rows."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cinelake.llm import bpe, chat, fingerprints, jaccard, language, mixing, phrases, quality, secrets, token_files, topk, warc, whitening
from cinelake.llm.frames import spread
from tests.conftest import data_root

BASE_KINDS = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 8),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"([0-9a-f]+)"), 32),
}
CORPUS_JOBS = [
    bpe.tokenized_documents, chat.training_chats, fingerprints.edit_sensitivity, jaccard.near_copies, language.document_languages,
    mixing.mixed_documents, phrases.document_phrases, quality.document_quality, secrets.secret_report, token_files.document_token_files,
    topk.similar_embeddings, warc.archived_pages, whitening.whitened_embeddings, corpus_pipeline.run,
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def texts(spark, odd):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}


def test_tokens_equal_the_tokenizers_library(spark, odd, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    found = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in bpe.tokenized_documents(spark, odd).collect()}
    expected = {}
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        expected[doc_id] = (len(ids), sha256(",".join(map(str, ids))), sha256(tokenizer.decode(ids, skip_special_tokens=False)))
    assert found == expected


@pytest.mark.parametrize("space", ["\t", " ", "\n "])
def test_long_white_space_is_joined_like_the_library_does(space):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    codec = bpe.Codec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for size in (30_000, 1_000_000):
        text = f"a{space * size}b"
        joined = codec.join_all([codec.encode(text[k : k + 50_000]) for k in range(0, len(text), 50_000)]).tolist()
        assert codec.decode(joined) == text
        if size < 100_000:
            assert joined == tokenizer.encode(text, add_special_tokens=False).ids


def test_secrets_equal_plain_patterns(spark, odd, texts):
    found = {r.doc_id: ((r.n_assign, r.n_access, r.n_hex), r.base_sha256) for r in secrets.secret_report(spark, odd).collect()}
    expected = {}
    for doc_id, text in texts.items():
        spans = [(m.start(), k, kind, m.end()) for k, (kind, (rule, least)) in enumerate(BASE_KINDS.items()) for m in rule.finditer(text) if len(m[1]) >= least]
        counts = Counter(kind for _, _, kind, _ in spans)
        expected[doc_id] = (tuple(counts[k] for k in BASE_KINDS), sha256(",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans))))
    assert found == expected


def test_redaction_keeps_columns_with_any_name(spark, scratch):
    # The password is made up for the test.
    docs = spark.createDataFrame([(1, "password=abcdefgh1", "own", [1])], "doc_id long, text string, blob string, spans array<int>")
    assert [tuple(r) for r in secrets.redact(docs, scratch + "/ledger").collect()] == [(1, "[SECRET]", "own", [1])]
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    long = spark.createDataFrame([("x" * 60_000, 7, "own", 1)], "text string, ids_of int, whole string, part_tokens int")
    (row,) = bpe.encode(long, vocabulary).collect()
    assert (row.ids_of, row.whole, row.part_tokens) == (7, "own", 1) and row.tokens


def test_no_shown_conversation_begins_another(spark, odd):
    turns = defaultdict(set)
    for r in spark.read.parquet(f"{odd}/conversations.parquet").collect():
        if r.conv_id is not None:
            turns[r.conv_id].add((r.turn is None, r.turn or 0, r.role, r.text))
    whole = {conv: frozenset(rows) for conv, rows in turns.items()}

    def begins(a, b):
        last = max(t[:2] for t in a)
        return a < b and all(t[:2] > last for t in b - a)

    kept = {c for c, a in whole.items() if not any(begins(a, b) or (a == b and other < c) for other, b in whole.items())}
    assert {r.conv_id for r in chat.training_chats(spark, odd).collect()} == kept


def test_archive_equals_plain_digests(spark, odd):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    newest = {body: max(k for k, b in pages.items() if b == body) for body in set(pages.values())}
    expected = {}
    for page_id, body in pages.items():
        revisit = len(body) >= 1_000 and newest[body] != page_id
        expected[page_id] = (len(body), hashlib.sha1(body).hexdigest(), "revisit" if revisit else "response", newest[body] if revisit else None)
    assert {r.page_id: tuple(r)[1:] for r in warc.archived_pages(spark, odd).collect()} == expected


def test_mix_sizes_equal_plain_counts(spark, odd, texts):
    found = mixing.mixed_documents(spark, odd).collect()
    assert {r.doc_id: r["size"] for r in found} == {k: len(re.findall(r"[^\x20\x09-\x0D]+", t)) for k, t in texts.items()}
    assert all(r.taken <= 3 * r["size"] for r in found)


def test_tiny_shares_of_huge_tables_can_be_taken(spark):
    # 6,000 of 10 billion rows are a share of 6e-7; 5 million rows then give 3.
    place = spread(F.col("id"))
    rows = spark.range(5_000_000).agg(F.count_if(place <= 6_000 / 10**10), F.count_if(place <= 0.001), F.min(place), F.max(place)).first()
    assert rows[0] <= 12 and 4_500 < rows[1] < 5_500 and 0 <= rows[2] < 1e-5 and 1 - 1e-5 < rows[3] <= 1


def test_pipeline_gives_tokens_of_clean_documents(spark, odd, texts):
    result = corpus_pipeline.run(spark, odd).collect()
    assert result and {r.doc_id for r in result} <= set(texts)
    assert all(r.n_tokens == len(r.tokens) for r in result)
    codec = bpe.Codec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for r in result[:200]:
        text = codec.decode(r.tokens)
        assert text == texts[r.doc_id] or "[SECRET]" in text


@pytest.mark.parametrize("job", CORPUS_JOBS, ids=lambda job: f"{job.__module__}.{job.__name__}")
def test_tables_without_rows_give_no_rows(spark, odd, tmp_path_factory, job):
    folder = str(tmp_path_factory.mktemp("empty"))
    for table in ("documents", "embeddings", "pages", "labels", "conversations"):
        spark.read.parquet(f"{odd}/{table}.parquet").limit(0).write.parquet(f"{folder}/{table}.parquet")
    assert job(spark, folder).count() == 0
