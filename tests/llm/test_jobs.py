"""The corpus jobs on whole small tables, against plain versions of what they return."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tiktoken.load import load_tiktoken_bpe

from incidentflow.llm import bpe, jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def docs(spark, small) -> dict[int, str]:
    return {row.doc_id: row.text or "" for row in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()}


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def remainder(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def rows(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()))


def test_repeats(spark, small, docs):
    words = {doc_id: WORD.findall(text) for doc_id, text in docs.items()}
    first: dict[tuple, int] = {}
    for doc_id in sorted(words):
        for i in range(len(words[doc_id]) - 49):
            first.setdefault(tuple(words[doc_id][i : i + 50]), doc_id)
    expected = []
    for doc_id, own in words.items():
        gone = np.zeros(len(own), bool)
        for i in range(len(own) - 49):
            if first[tuple(own[i : i + 50])] < doc_id:
                gone[i : i + 50] = True
        kept = " ".join(word for word, out in zip(own, gone) if not out)
        expected.append((doc_id, len(own), int(gone.sum()), sha(kept.encode())))
    assert any(row[2] for row in expected)
    assert rows(jobs.document_repeats(spark, small), "doc_id", "n_words", "n_removed", "kept_sha256") == sorted(expected)


def test_near_duplicates(spark, small, docs):
    sets = {}
    for doc_id, text in docs.items():
        words = WORD.findall(text.translate(LOWER))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {doc_id: doc_id for doc_id in docs}
    ids = sorted(docs)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {doc_id: low if of == high else of for doc_id, of in group.items()}
    expected = [(doc_id, len(sets[doc_id]), group[doc_id], group[doc_id] == doc_id) for doc_id in ids]
    assert not all(row[3] for row in expected)
    assert rows(jobs.duplicate_documents(spark, small), "doc_id", "n_shingles", "component_id", "kept") == expected


def test_token_digests(spark, small, docs):
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=load_tiktoken_bpe(jobs.rank_file()), special_tokens={})
    expected = []
    for doc_id, text in docs.items():
        ids = plain.encode_ordinary(text)
        expected.append((doc_id, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(text.encode())))
    assert rows(jobs.encode_documents(spark, small), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted(expected)


def test_secrets_in_fixed_formats(spark, small, docs):
    assign = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
    kinds = (
        ("assign", lambda text: [m for m in assign.finditer(text) if len(m[2]) >= 12]),
        ("access", lambda text: [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]),
        ("hex", lambda text: [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]),
    )
    expected = []
    for doc_id, text in docs.items():
        spans = sorted((m.start(), i, m.end()) for i, (_, find) in enumerate(kinds) for m in find(text))
        counts = Counter(i for _, i, _ in spans)
        listed = ",".join(f"{kinds[i][0]}:{start}:{end}" for start, i, end in spans)
        expected.append((doc_id, counts[0], counts[1], counts[2], sha(listed.encode())))
    assert any(sum(row[1:4]) for row in expected)
    assert rows(jobs.document_secrets(spark, small), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == sorted(expected)


def test_language_model_counts(spark, small, docs):
    tokens = {doc_id: [*WORD.findall(text.translate(LOWER)), None] for doc_id, text in docs.items()}
    counts = Counter(token for doc_id, own in tokens.items() if remainder(doc_id, 7) != 2 for token in own)
    total = sum(counts.values())
    base = {token: math.log10((counts[token] + 1) / (total + len(counts) + 1)) for own in tokens.values() for token in own}
    found = jobs.language_model_scores(spark, small).collect()
    assert len(found) == len(docs)
    for row in found:
        own = tokens[row.doc_id]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (remainder(row.doc_id, 7) == 2, len(own), sum(counts[t] > 0 for t in own), total)
        assert row.base_score == pytest.approx(sum(base[token] for token in own), rel=1e-9)
    held_out = [row for row in found if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_nearest_vectors(spark, small):
    stored = spark.read.parquet(f"{small}/embeddings.parquet").select("vec_id", "embedding").collect()
    usable = [row for row in stored if row.embedding is not None and all(x is not None and math.isfinite(x) for x in row.embedding)]
    ids, vectors = np.array([row.vec_id for row in usable]), np.floor(np.array([row.embedding for row in usable], float) * 1024).astype(np.int64)
    expected = []
    for at in np.flatnonzero(ids % 100 == 0):
        score = vectors @ vectors[at]
        best = [i for i in np.lexsort((ids, -score)) if i != at][:10]
        expected += [(int(ids[at]), rank, int(ids[i]), int(score[i])) for rank, i in enumerate(best, 1)]
    assert rows(jobs.nearest_vectors(spark, small), "query_id", "rank", "vec_id", "score") == sorted(expected) != []


def test_languages_of_held_out_documents(spark, small, docs):
    truth = {row.doc_id: row.lang for row in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang").collect()}
    found = jobs.document_languages(spark, small).collect()
    assert sorted(row.doc_id for row in found) == sorted(docs)
    assert all(row.held_out == (remainder(row.doc_id, 5) == 0) and 0 <= row.score <= 1 for row in found)
    judged = [row.lang_pred == truth[row.doc_id] for row in found if row.held_out and truth[row.doc_id] and row.lang_pred != "und"]
    assert sum(judged) >= 0.9 * len(judged) > 0
