"""Corpus jobs: each applies one operator to the whole of a stored table and returns a DataFrame.

Every job takes the session and the folder with the tables `documents`, `embeddings`, `benchmark` and
`labels`, one Parquet dataset each. Tokenizer files are looked up in the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from incidentflow.llm import bpe, language, leaks, lexicon, nearest, neardup, negatives, packing, pitman_yor, quality, repeats, secrets, whitening
from incidentflow.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def rank_file() -> str:
    """The rank file of the multilingual byte-level vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def fold(folds: int) -> Column:
    """A fixed share of the documents by doc_id: the remainder of its text's CRC-32 (0 for null)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def _whole_vectors(spark: SparkSession, folder: str, steps: int) -> DataFrame:
    """Embeddings whose components are all finite, with `vector`: these in whole steps of 1/steps, rounded down."""
    finite = "NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * steps))
    return _table(spark, folder, "embeddings").where(finite).withColumn("vector", whole)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors, by inner product in steps of 1/1024, of every hundredth vector."""
    return nearest.nearest(_whole_vectors(spark, folder, 1024), "vec_id % 100 = 0")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four strongest whitened components of every embedding, in steps of 1/256."""
    return whitening.whiten(_whole_vectors(spark, folder, 256))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding. The labels of every seventh one are moved on by one, so that
    neighbours with a wrong label are among them."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(_whole_vectors(spark, folder, 256).withColumn("label", moved), "vec_id % 100 = 0")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text they decode to."""
    return bpe.token_digests(_table(spark, folder, "documents"), rank_file())


def encode_documents_by_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document under the English byte-level vocabulary."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = lexicon.encode_texts(_table(spark, folder, "documents"), tokenizer)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return found.select("doc_id", n_tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids, packed into training sequences of 2,048."""
    return packing.pack_tokens(_table(spark, folder, "documents"), rank_file())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside one fold of five."""
    docs = _table(spark, folder, "documents")
    model = language.learn(docs.where(fold(5) != 0))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score", "languages")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, with counts and a digest of the fixed formats."""
    spans = F.col("spans")
    fixed = F.filter(spans, lambda span: span["kind"] != "literal")
    return secrets.scan_secrets(_table(spark, folder, "documents")).select(
        "doc_id",
        *(secrets.count_kind("spans", kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(secrets.spans_text(fixed), 256).alias("base_sha256"),
        secrets.spans_text(spans).alias("spans"),
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of 50 words from earlier ones, and what is left."""
    found = repeats.remove_repeats(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, and which one of a group is kept."""
    return neardup.near_duplicates(_table(spark, folder, "documents"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, word for word or with up to a fifth of them changed."""
    return leaks.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable a language model finds every document; it learns from all but one fold of seven."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", (fold(7) != 2).alias("learn"))
    scores = pitman_yor.score_texts(docs, "learn")
    return scores.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like those labelled as good and not toxic, without a passage like those labelled toxic."""
    labels = _table(spark, folder, "labels")
    trusted, toxic = labels.where("quality = 1 AND toxic = 0"), labels.where("toxic = 1")
    return quality.classify(_table(spark, folder, "documents"), trusted, toxic)
