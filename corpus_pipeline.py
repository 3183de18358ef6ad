"""Prepares a corpus for training: from raw documents to token ids, in five stages.

Each stage is a function of the session, the documents and the folder with the other tables, and
returns a DataFrame. All but the last return the columns they were given. `run` applies them in order;
what a stage returns is written to the shared checkpoint folder and read again for the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from incidentflow.llm import bpe, jobs, language, leaks, neardup, secrets
from incidentflow.session import new_workspace
from incidentflow.sources.tables import table_path


def _all_columns(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{name}`") for name in docs.columns]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, and those where no language makes up half of the text.

    The languages are those that `lang` names in these documents. A null `lang` gets the one found; if
    no document has a `lang`, nothing can be told apart and only documents without a letter go.
    """
    model = language.learn(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rest = F.struct(*_all_columns(docs.drop("text"))).alias("rest")
    found = language.identify(docs.select("text", rest), model).where(f"lang_pred <> '{language.UNKNOWN}' AND score >= 0.5")
    back = {name: F.col("rest")[name] for name in docs.columns if name != "text"} | {"text": F.col("text"), "lang": F.coalesce(F.col("rest")["lang"], "lang_pred")}
    return found.select(*(back[name].alias(name) for name in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest doc_id, of each group of near-duplicates.

    Rows that share a doc_id are one document: all of them stay if any of their texts does.
    """
    verdicts = neardup.near_duplicates(docs).groupBy("doc_id").agg(F.max("kept").alias("kept"))
    return docs.join(verdicts.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(*_all_columns(docs))


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark; of rows that share a doc_id, only those that do."""
    items = spark.read.parquet(table_path(folder, "benchmark"))
    row = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_id")
    leaked = leaks.find_leaks(docs.select(row, "text"), items).select(F.col("doc_id.doc_id").alias("leaked_id"), F.col("doc_id.text_hash").alias("leaked_hash"))
    same = docs["doc_id"].eqNullSafe(leaked["leaked_id"]) & (F.xxhash64(docs["text"]) == leaked["leaked_hash"])
    return docs.join(leaked, same, "left_anti").select(*_all_columns(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mask; every document stays."""
    return secrets.mask_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn every text into token ids, with the bytes that they decode to."""
    return bpe.encode_texts(docs, jobs.rank_file())


STAGES = [
    ("languages", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_leaked_benchmarks),
    ("secrets", mask_secrets),
    ("token_ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns what the last one returns."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    workspace = new_workspace(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{workspace}/{name}")
        docs = spark.read.parquet(f"{workspace}/{name}")
    return docs
