"""Tokens, languages, quality, secrets, nearest vectors and the whole corpus pipeline."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from incidentflow.llm import bpe, jobs, language, nearest, packing, quality, secrets


@pytest.fixture(scope="module")
def rank_lines() -> bytes:
    with open(jobs.rank_file(), "rb") as file:
        return file.read()


@pytest.mark.parametrize("part_chars", [2, 7, 40])
def test_joined_parts_equal_one_pass(rank_lines, part_chars):
    coder, draw = bpe.ByteBpe(rank_lines, part_chars), random.Random(part_chars)
    pieces = ["'", "'s", "'re", " ", "  ", "\n", " ", "\x1c", "a", "the", "é", "1", "23", "!", "你好", "。", "E"]
    for _ in range(1500):
        text = "".join(draw.choices(pieces, k=draw.randrange(60)))
        ids = coder.encode(text)
        assert ids.tolist() == coder.encoding.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_encoding_goes_round(odd, odd_rows):
    found = {row.doc_id: row for row in bpe.encode_texts(odd, jobs.rank_file()).collect()}
    assert {key: bytes(row.decoded).decode() for key, row in found.items()} == {row[0]: row[1] or "" for row in odd_rows}
    counts = {row.doc_id: row.n_tokens for row in bpe.token_digests(odd, jobs.rank_file()).collect()}
    assert counts == {key: len(row.ids) // 4 for key, row in found.items()}


def test_packing_keeps_every_token(odd, odd_rows, rank_lines):
    size, coder = 64, bpe.ByteBpe(rank_lines)
    parts: dict[int, dict[int, list[int]]] = {}
    rows = packing.pack_tokens(odd, jobs.rank_file(), size=size, block_tokens=3000).collect()
    for row in rows:
        ids, positions = (np.frombuffer(data, "<u2") for data in (row.input_ids, row.position_ids))
        assert len(ids) == len(positions) == size and row.cu_seqlens[0] == 0 and row.cu_seqlens[-1] <= size
        for doc_id, offset, start, end in zip(row.doc_ids, row.offsets, row.cu_seqlens, row.cu_seqlens[1:]):
            assert positions[start:end].tolist() == list(range(end - start))
            parts.setdefault(doc_id, {})[offset] = ids[start:end].tolist()
    joined = {doc_id: sum((own[at] for at in sorted(own)), []) for doc_id, own in parts.items()}
    assert joined == {row[0]: coder.encode(row[1]).tolist() for row in odd_rows if row[1]}
    assert len({row.pack_id for row in rows}) == len(rows)


def test_best_fit_takes_the_least_room():
    assert packing.best_fit([6, 5, 4, 3, 2], 10) == [[0, 2], [1, 3, 4]]
    draw = random.Random(1)
    lengths = [draw.randrange(1, 101) for _ in range(500)]
    packs = packing.best_fit(lengths, 100)
    assert sorted(i for pack in packs for i in pack) == list(range(500))
    assert all(sum(lengths[i] for i in pack) <= 100 for pack in packs) and len(packs) <= 1.1 * sum(lengths) / 100


def test_languages_of_unseen_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    found = language.identify(docs.where("doc_id % 5 = 0"), language.learn(docs.where("doc_id % 5 <> 0")))
    right, share = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.max("score")).first()
    assert right > 0.97 and share <= 1


def test_language_of_odd_texts(odd, odd_rows, nothing):
    for model in (language.learn(odd), language.learn(nothing)):
        found = {row.doc_id: row for row in language.identify(odd, model).collect()}
        assert {key for key, row in found.items() if row.lang_pred == "und"} >= {10, 11, 12, 21}
        assert len(found) == len(odd_rows) and found[10].score == 0 and found[10].languages == []
    assert language.identify(nothing, language.learn(odd)).count() == 0


def test_mixed_languages_are_both_found(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").where("length(text) BETWEEN 1000 AND 3000")
    model = language.learn(docs)
    one, other = (docs.where(f"lang = '{lang}'").orderBy("doc_id").first().text for lang in ("de", "fr"))
    mixed = spark.createDataFrame([(1, f"{one} {other}")], "doc_id long, text string")
    assert language.identify(mixed, model).first().languages == ["de", "fr"]


def test_quality_tells_noise_from_trusted_text(spark, odd, nothing, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").where("length(text) > 300").select("doc_id", "text", "lang")
    noise = docs.limit(20).select((F.col("doc_id") + 10_000_000).alias("doc_id"), F.translate("text", "aeinost", "#%7!z?q").alias("text"), "lang")
    trusted = spark.read.parquet(f"{medium}/labels.parquet").where("quality = 1 AND toxic = 0")
    found = quality.classify(docs.union(noise), trusted)
    rate = lambda rows: rows.agg(F.avg(F.col("good").cast("int"))).first()[0]
    assert rate(found.where("doc_id >= 10000000")) == 0
    assert rate(found.join(trusted, "doc_id")) > 0.97
    untrusted = {row.doc_id: row for row in quality.classify(odd, nothing).collect()}
    assert untrusted[10].perplexity is None and not untrusted[10].good and not untrusted[11].good and untrusted[13].good
    assert quality.classify(nothing, trusted).count() == 0


def test_quality_finds_insults_in_unseen_english_texts(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    trusted, toxic = labels.where("quality = 1 AND toxic = 0"), labels.where("toxic = 1")
    found = quality.classify(docs, trusted.where("doc_id % 3 <> 0"), toxic.where("doc_id % 3 <> 0"))
    rate = lambda rows: found.join(rows.where("doc_id % 3 = 0"), "doc_id").agg(F.avg(F.col("good").cast("int"))).first()[0]
    english = docs.where("lang = 'en'").select("doc_id")
    assert rate(toxic.where("quality = 1").join(english, "doc_id")) < 0.2 and rate(trusted) > 0.95


def test_worst_passage_of_each_text():
    ratio = np.array([-1.0, 2, -1, 3, -9, 1, -2, -1, 5])
    assert quality.worst_passages(ratio, np.array([0, 6, 8, 8, 9])).tolist() == [4, 0, 0, 5]


# The credentials in these texts are made up for the test.
SECRETS = [
    ('token = "abcdefghijkl"', ["assign:0:21"]),
    ("token=short", []),
    ("token=secret:abcdefghijklmnop", ["literal:6:29"]),
    ("é AKIA" + "A1" * 8 + " 0123456789abcdef0", ["access:2:22", "hex:23:40"]),
    ("dbPwd: 'Xk29-fjQ.pw81'", ["literal:8:21"]),
    ("base = 'Xk29-fjQ.pw81'\nserver.private_key = base", ["literal:8:21"]),
    ('config["password"] = "Xk29-fjQ.pw81"', ["literal:22:35"]),
    ("os.environ['DB_PASSWORD'] = 'Xk29-fjQ.pw81'", ["literal:29:42"]),
    ('password: str = "Xk29-fjQ.pw81"', ["literal:17:30"]),
    ('def login(user: str, password: Optional[str] = "Xk29-fjQ.pw81")', ["literal:48:61"]),
    ('password: str | None="Xk29-fjQ.pw81"', ["literal:22:35"]),
    ("user: name, dbPwd = 'Xk29-fjQ.pw81'", ["literal:21:34"]),
    ("dbPwd = '${FROM_ENVIRONMENT}'\nnote: see below\ncolour = 'Xk29-fjQ.pw81'", []),
    (r'password = "Xk29-\"fjQ.pw81"', ["literal:12:27"]),
    ('dbPwd = """Xk29-fjQ.pw81"""', ["literal:11:24"]),
    ('dbPwd = base + "Xk29-fjQ.pw81"', ["literal:16:29"]),
    ('get("db.password", "Xk29-fjQ.pw81")', ["literal:20:33"]),
    ('dbPwd = f"Xk29-fjQ.pw81"', ["literal:10:23"]),
    ('#define DB_PASSWORD "Xk29-fjQ.pw81"', ["literal:21:34"]),
    ("<password>Xk29-fjQ.pw81</password>", ["literal:10:23"]),
    ('user, pwd = "x", "Xk29-fjQ.pw81"', ["literal:18:31"]),
    ("DBPWD=Xk29-fjQ.pw81", ["literal:6:19"]),
    ("dbPwd := `Xk29-fjQ.pw81`", ["literal:10:23"]),
    ('<colour>Xk29-fjQ.pw81</colour>, get("size", "Xk29-fjQ.pw81")', []),
    (None, []),
    ("", []),
    ("a, " * 50_000 + "a,  " * 50_000 + "'x', " * 50_000 + 'a="' * 50_000, []),
    ("=" * 5000 + "a" * 50_000, ["hex:5000:55000"]),
]


def test_secrets(spark, nothing):
    rows = [(i, text) for i, (text, _) in enumerate(SECRETS)]
    found = secrets.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    told = {row.doc_id: row.told for row in found.select("doc_id", secrets.spans_text("spans").alias("told")).collect()}
    assert told == {i: ",".join(spans) for i, (_, spans) in enumerate(SECRETS)}
    assert secrets.scan_secrets(nothing).count() == 0


def test_masked_secrets(spark):
    docs = spark.createDataFrame([(1, SECRETS[4][0] + ".", 22), (2, "plain", 99), (3, None, None)], "doc_id long, text string, n_chars long")
    assert {tuple(row) for row in secrets.mask_secrets(docs).collect()} == {(1, "dbPwd: '[secret]'.", 18), (2, "plain", 99), (3, None, None)}


def test_nearest_matches_brute_force(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.integers(-9, 9, size=6).tolist()) for i in range(1200)]
    rows += [(2000, rows[0][1]), (2001, None), (2002, []), (2003, [1, None, 1, 1, 1, 1]), (2004, [1, 2]), (None, rows[1][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = [tuple(row) for row in nearest.nearest(vectors, "vec_id % 100 = 0", k=5).orderBy("query_id", "rank").collect()]
    usable = [(i, np.array(vector)) for i, vector in rows if i is not None and vector and len(vector) == 6 and None not in vector]
    expected = []
    for query, own in usable:
        if query % 100 == 0:
            best = sorted((-int(own @ vector), i) for i, vector in usable if i != query)[:5]
            expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, start=1)]
    assert found == sorted(expected)
    assert nearest.nearest(vectors.where("vec_id < 0"), "true").count() == 0


def test_pipeline_keeps_one_clean_copy_of_each_document(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    ids = [row.doc_id for row in result.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and 0.6 * docs.count() < len(ids) < docs.count()


def test_pipeline_stages_on_odd_rows(spark, odd, nothing, small):
    for docs in (odd, nothing):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, small).columns == docs.columns
            stage(spark, docs, small).count()


def test_pipeline_stages_on_repeated_and_null_ids(spark, tmp_path):
    passage, other, third = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "pqr")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(3, other), (5, other), (5, third), (5, third), (6, other), (7, passage), (8, passage.upper()), (8, None), (None, passage), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("a.b", F.lit(1))
    stages = dict(corpus_pipeline.STAGES)
    left = lambda name: sorted(((row.doc_id, row.text) for row in stages[name](spark, docs, str(tmp_path)).collect()), key=repr)
    assert left("near_duplicates") == sorted([row for row in rows if row[0] != 6], key=repr)
    assert left("benchmark_leaks") == sorted([row for row in rows if (row[1] or "").lower() != passage], key=repr)
