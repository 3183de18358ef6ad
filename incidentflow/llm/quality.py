"""Quality of texts under character n-gram models of trusted and of toxic texts.

The models are interpolated modified Kneser-Ney over runs of four bytes. Their counts stay in Spark tables.
Chunks of documents send the distinct runs they hold to shards, where these are joined with the counts
of each order, and get their log-probabilities back. A document passes if neither its perplexity nor its
toxicity lies above a quantile of that of trusted texts in the same language.

Perplexity is a mean over the whole text, which a few insults hardly move. Toxicity is that of the worst
passage, of any length: how much more probable the model of toxic texts finds it than that of trusted ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from incidentflow.llm.chunks import Asked, Gathered, chunk_count, deal
from incidentflow.llm.words import text_bytes
from incidentflow.session import checkpoint_root

#: Bytes in a run; each text counts as if this many less one line breaks came before it.
ORDER = 4

#: Texts each model learns from, at most. They bound the tables of counts.
TRAINING_TEXTS = 20_000

#: Perplexity and toxicity below which this share of trusted texts lies, for each language; texts above one of them fail.
QUANTILE = 0.995


def runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The run of bytes that ends at each byte of each text, and where each text begins among them."""
    apart = pc.binary_join_element_wise("\n" * (ORDER - 1), pc.fill_null(texts, ""), "")
    data, start = text_bytes(apart)
    data = data[: start[-1]].astype(np.uint64)
    code = np.zeros(max(0, len(data) - ORDER + 1), dtype=np.uint64)
    for step in range(ORDER):
        code = (code << np.uint64(8)) | data[step : step + len(code)]
    keep = np.ones(len(code), dtype=bool)
    for step in range(1, ORDER):  # runs that reach over from one text to the next
        keep[start[1:-1] - step] = False
    return code[keep], start - (ORDER - 1) * np.arange(len(start))


def run_counts(texts: DataFrame) -> DataFrame:
    """How often each run of ORDER bytes occurs in all texts: code and n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 2000):
                code, n = np.unique(runs(batch["text"].slice(begin, 2000))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(code.astype(np.int64)), pa.array(n.astype(np.int64))], ["code", "n"])

    return texts.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def _discounts(table: DataFrame) -> list[float]:
    """The discounts for counts of one, two, and three or more, from the counts of counts."""
    n1, n2, n3, n4 = (max(1, x or 0) for x in table.agg(*(F.count_if(F.col("n") == i) for i in (1, 2, 3, 4))).first())
    y = n1 / (n1 + 2 * n2)
    return [min(max(i - (i + 1) * y * after / before, 0.05), i - 0.05) for i, before, after in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]


class KneserNey:
    """Interpolated modified Kneser-Ney estimates, as one table of counts for each order."""

    def __init__(self, counts: DataFrame):
        tables = {ORDER: counts.checkpoint()}
        for order in range(ORDER - 1, 0, -1):
            shorter = F.col("code").bitwiseAND((1 << 8 * order) - 1).alias("code")
            tables[order] = tables[order + 1].groupBy(shorter).agg(F.count("*").alias("n")).checkpoint()
        self.own, self.context = {}, {}
        for order, table in tables.items():
            discounts = _discounts(table)
            discount = F.element_at(F.array(*map(F.lit, discounts)), F.least("n", F.lit(3)).cast("int"))
            held = F.sum(discount).alias("held")
            self.own[order] = table.select(F.col("code").alias(f"own{order}"), (F.col("n") - discount).alias(f"n{order}"))
            before = F.shiftright("code", 8).alias(f"before{order}")
            self.context[order] = table.groupBy(before).agg(F.sum("n").alias(f"all{order}"), held.alias(f"held{order}"))

    def score(self, codes: DataFrame, name: str) -> DataFrame:
        """Add the natural logarithm of the last byte's probability after the others to each code."""
        given, chance = codes.columns, F.lit(1 / 256)
        for order in range(1, ORDER + 1):
            code = F.col("code").bitwiseAND((1 << 8 * order) - 1)
            codes = codes.join(self.own[order], code == F.col(f"own{order}"), "left")
            codes = codes.join(self.context[order], F.shiftright(code, 8) == F.col(f"before{order}"), "left")
            mixed = (F.coalesce(f"n{order}", F.lit(0.0)) + F.col(f"held{order}") * chance) / F.col(f"all{order}")
            codes = codes.withColumn(f"chance{order}", F.coalesce(mixed, chance))
            chance = F.col(f"chance{order}")
        return codes.select(*given, F.log(chance).alias(name))


def worst_passages(ratio: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The greatest sum of any unbroken passage of each text, or 0; text i has the ratios from start[i] to start[i + 1]."""
    sums = np.concatenate([[0.0], np.cumsum(ratio, dtype=float)])
    parts = (sums[a : b + 1] for a, b in zip(start[:-1].tolist(), start[1:].tolist()))
    return np.array([(part - np.minimum.accumulate(part)).max() for part in parts], dtype=float)


def perplexities(docs: DataFrame, model: KneserNey, toxic: KneserNey | None = None, count: int | None = None) -> DataFrame:
    """doc_id, lang, the perplexity of each byte of the text and its toxicity; both null for a null or empty text.

    Toxicity is the natural logarithm of how many times as probable the worst passage is under the model of
    toxic texts; 0 without such a model.
    """
    n = count or chunk_count(docs, 16_000_000)
    chunks = deal(docs.select("doc_id", "lang", "text"), n).groupBy("chunk")
    slices = lambda table: (table.slice(begin, 500) for begin in range(0, len(table), 500))

    def distinct(table: pa.Table) -> np.ndarray:
        return np.unique(np.concatenate([np.unique(runs(part["text"])[0]) for part in slices(table)]))

    def ask(table: pa.Table) -> pa.Table:
        asked = Asked(distinct(table), n)
        return asked.rows(table["chunk"][0].as_py(), codes=asked.codes)

    def list_codes(table: pa.Table) -> pa.Table:
        return pa.table({"code": pa.array(Gathered(table).codes.astype(np.int64))})

    def answer(table: pa.Table, scores: pa.Table) -> pa.Table:
        shard = Gathered(table)
        code = scores["code"].to_numpy()
        order = np.argsort(code)
        log, toxic_log = (scores[name].to_numpy()[order] for name in ("log", "toxic_log"))
        ratio = shard.parted((toxic_log - log).astype("<f2"))
        return pa.table({"chunk": table["chunk"], "shard": table["shard"], "log": shard.parted(log.astype("<f4")), "ratio": ratio})

    def finish(table: pa.Table, told: pa.Table) -> pa.Table:
        codes = distinct(table)
        asked = Asked(codes, n)
        log, ratio = asked.told(told, "log", "<f4")[asked.index], asked.told(told, "ratio", "<f2")[asked.index]
        values, worst = [], []
        for part in slices(table):
            code, start = runs(part["text"])
            at = np.searchsorted(codes, code)
            sums = np.concatenate([[0.0], np.cumsum(log[at], dtype=float)])
            size = np.diff(start)
            mean = (sums[start[1:]] - sums[start[:-1]]) / np.maximum(size, 1)
            values.append(pa.array(np.exp(-mean), mask=size == 0))
            worst.append(pa.array(worst_passages(ratio[at], start), mask=size == 0))
        found = {"perplexity": pa.chunked_array(values, pa.float64()), "toxicity": pa.chunked_array(worst, pa.float64())}
        return pa.table({"doc_id": table["doc_id"], "lang": table["lang"], **found})

    questions = chunks.applyInArrow(ask, "shard int, chunk int, codes binary").groupBy("shard")
    scored = model.score(questions.applyInArrow(list_codes, "code long"), "log")
    scored = toxic.score(scored, "toxic_log") if toxic else scored.withColumn("toxic_log", F.col("log"))
    scored = scored.withColumn("shard", F.pmod("code", F.lit(n)).cast("int"))
    answers = questions.cogroup(scored.groupBy("shard")).applyInArrow(answer, "chunk int, shard int, log binary, ratio binary")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return chunks.cogroup(answers.groupBy("chunk")).applyInArrow(finish, f"doc_id {id_type}, lang string, perplexity double, toxicity double")


def _some(ids: DataFrame, most: int) -> DataFrame:
    """As many of the ids as given at most, picked by a hash."""
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def classify(docs: DataFrame, trusted: DataFrame, toxic: DataFrame | None = None) -> DataFrame:
    """Whether the text of each document reads like trusted text in its language, and no passage like toxic text.

    docs has doc_id, text and lang; trusted has the doc_id of documents known to be good, toxic that of
    documents known to be toxic. Each model learns from TRAINING_TEXTS of them at most, picked by a hash of
    doc_id, and that of trusted texts from half of them at most: the others show how toxic a good text
    looks that the model has not seen. Perplexities and thresholds are taken over all documents. Returns
    doc_id, lang, perplexity (for each byte), threshold, toxicity (of the worst passage), toxicity_threshold
    and good, one row for each input row.

    A null or empty text has no perplexity and is not good. Documents with a null lang form a group of
    their own. A language without trusted documents gets the thresholds over all trusted documents; if
    there are none at all, the thresholds are null and every document with a text is good. Without toxic
    documents, every toxicity is 0. Rows with equal doc_id are judged one by one. Further input columns
    are ignored.
    """
    checkpoint_root(docs.sparkSession)
    trusted = trusted.select("doc_id").where("doc_id IS NOT NULL").distinct()
    training = _some(trusted, min(TRAINING_TEXTS, (trusted.count() + 1) // 2)).checkpoint()
    learn = lambda ids: KneserNey(run_counts(docs.join(F.broadcast(ids), "doc_id", "left_semi")))
    toxic = toxic and _some(toxic.select("doc_id").where("doc_id IS NOT NULL").distinct(), TRAINING_TEXTS).checkpoint()
    toxic_model = learn(toxic) if toxic and not docs.join(F.broadcast(toxic), "doc_id", "left_semi").isEmpty() else None
    found = perplexities(docs, learn(training), toxic_model).checkpoint()
    known = found.join(trusted, "doc_id").join(F.broadcast(training.withColumn("seen", F.lit(True))), "doc_id", "left")
    quantile = lambda values: F.percentile_approx(values, F.lit(QUANTILE), F.lit(10_000))
    limits = quantile("perplexity"), quantile(F.when(F.col("seen").isNull(), F.col("toxicity")))
    by_lang = known.groupBy(F.col("lang").alias("of_lang")).agg(*(limit.alias(f"own{i}") for i, limit in enumerate(limits)))
    overall = known.agg(*limits).first()
    thresholds = (
        F.coalesce(f"own{i}", F.lit(overall[i]).cast("double")).alias(name) for i, name in enumerate(("threshold", "toxicity_threshold"))
    )
    judged = found.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")), "left").select(*found.columns, *thresholds)
    passes = [F.coalesce(F.col(value) <= F.col(limit), F.lit(True)) for value, limit in (("perplexity", "threshold"), ("toxicity", "toxicity_threshold"))]
    return judged.select(
        "doc_id", "lang", "perplexity", "threshold", "toxicity", "toxicity_threshold",
        (F.col("perplexity").isNotNull() & passes[0] & passes[1]).alias("good"),
    )
