"""Language identification: the mix of languages of each text, from byte trigrams.

Each language has trigram frequencies counted over labelled texts. A text is taken as words that are
each written in one language. Expectation-maximisation estimates the share of each language; then
languages are dropped one at a time as long as the likelihood, less a penalty for each language kept,
does not fall. The language with the largest remaining share is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from incidentflow.llm.words import text_bytes

UNKNOWN = "und"

#: Trigrams are hashed to this many features, which bounds a model to this many numbers a language.
FEATURES = 1 << 16

#: Words of a text that count in the mixture are weighted down, since trigrams overlap.
OVERLAP = 3.0

_SPACE = 0x20
_LETTERS = np.full(256, _SPACE, dtype=np.uint8)
_LETTERS[0x80:] = np.arange(0x80, 0x100)
_LETTERS[ord("a") : ord("z") + 1] = _LETTERS[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The feature of every letter with its neighbours, where words begin among them, and how many
    words lie before each text."""
    apart = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", " ")
    raw, text_start = text_bytes(apart)
    data = np.full(len(raw) + 1, _SPACE, dtype=np.uint8)
    data[1:] = _LETTERS[raw]
    at = np.flatnonzero(data != _SPACE)
    before = data[at - 1]
    code = (before.astype(np.uint32) << np.uint32(16)) | (data[at].astype(np.uint32) << np.uint32(8)) | data[at + 1]
    feature = (code * np.uint32(2654435761)) >> np.uint32(16)
    begin = np.flatnonzero(before == _SPACE)
    return feature, begin, np.searchsorted(at[begin], text_start + 1)


class LanguageModel:
    """Trigram log-probabilities of each language, languages in alphabetical order."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smooth = counts + 0.5
        self.log = np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32)

    def predict(self, texts: pa.Array, rounds: int = 12, penalty: float = 2.0) -> tuple[list[str], np.ndarray, list[list[str]]]:
        """The main language of each text, its share, and all languages found in the text."""
        feature, begin, first = _trigrams(texts)
        n_words = np.diff(first)
        count = len(n_words)
        main, share = np.full(count, -1), np.zeros(count)
        kept = np.zeros((count, len(self.languages)), dtype=bool)
        some = np.flatnonzero(n_words)
        if len(some) and self.languages:
            score = np.stack([np.add.reduceat(row[feature], begin) for row in self.log], axis=1) / np.float32(OVERLAP)
            top = score.max(axis=1, keepdims=True)
            mixture = _Mixture(np.exp(score - top), n_words[some])
            shares, kept[some] = mixture.select(rounds, penalty)
            main[some], share[some] = shares.argmax(axis=1), np.minimum(shares.max(axis=1), 1.0)
        plain = pc.match_substring_regex(pc.fill_null(texts, ""), "[A-Za-z]").to_numpy(zero_copy_only=False)
        for row in np.flatnonzero(~plain & (main >= 0)):
            if not any(map(str.isalpha, texts[int(row)].as_py())):
                main[row], share[row], kept[row] = -1, 0.0, False
        names = [*self.languages, UNKNOWN]
        return [names[i] for i in main], share, [[names[i] for i in np.flatnonzero(row)] for row in kept]


class _Mixture:
    """Language shares of several texts at once; `like` has a row for each word, texts in order."""

    def __init__(self, like: np.ndarray, n_words: np.ndarray):
        self.like, self.n_words = like, n_words

    def fit(self, texts: np.ndarray, start: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
        """Shares and log-likelihoods of the chosen texts, from shares where 0 means left out."""
        first = np.cumsum(self.n_words) - self.n_words
        n = self.n_words[texts]
        begin = np.cumsum(n) - n
        whole = len(texts) == len(self.n_words)
        like = self.like if whole else self.like[np.arange(n.sum()) + np.repeat(first[texts] - begin, n)]
        shares = start.astype(np.float32)
        for _ in range(rounds):
            part = like * np.repeat(shares, n, axis=0)
            part /= part.sum(axis=1, keepdims=True) + np.float32(1e-30)
            shares = np.add.reduceat(part, begin, axis=0) / n[:, None].astype(np.float32)
        total = (like * np.repeat(shares, n, axis=0)).sum(axis=1) + np.float32(1e-30)
        return shares, np.add.reduceat(np.log(total), begin)

    def select(self, rounds: int, penalty: float) -> tuple[np.ndarray, np.ndarray]:
        """Shares after dropping languages that do not pay for themselves, and which were kept."""
        live = np.arange(len(self.n_words))
        size = self.like.shape[1]
        best, fit = self.fit(live, np.full((len(live), size), 1 / size), rounds)
        cost = penalty * np.log(self.n_words + 1.0)
        kept = np.ones(best.shape, dtype=bool)
        while len(live := live[kept[live].sum(axis=1) > 1]):
            trial = kept[live]
            ordered = np.where(trial, best[live], np.inf)
            trial[np.arange(len(live)), ordered.argmin(axis=1)] = False
            trial &= (best[live] >= 1e-3) | (best[live] == best[live].max(axis=1, keepdims=True))
            start = np.where(trial, best[live] + 1e-3, 0)
            alone = trial.sum(axis=1) == 1
            shares, value = self.fit(live, start / start.sum(axis=1, keepdims=True), 1 if alone.all() else rounds // 2)
            gain = value + (kept[live].sum(axis=1) - trial.sum(axis=1)) * cost[live] >= fit[live]
            live, trial, shares, value = live[gain], trial[gain], shares[gain], value[gain]
            kept[live], best[live], fit[live] = trial, shares, value
        return best, kept


def learn(labelled: DataFrame) -> LanguageModel:
    """Count trigrams for each language over all labelled texts (columns text and lang).

    Rows without a text or a language teach nothing. Counts are added up where the texts are read
    and then by Spark. What reaches the driver is the model: at most FEATURES numbers a language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for begin in range(0, batch.num_rows, 2000):
                part = batch.slice(begin, 2000)
                for lang in pc.unique(part["lang"]).to_pylist():
                    feature, _, _ = _trigrams(part["text"].filter(pc.equal(part["lang"], lang)))
                    seen = np.bincount(feature, minlength=FEATURES)
                    sums[lang] = sums[lang] + seen if lang in sums else seen
        for lang, seen in sums.items():
            at = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(seen[at], pa.int64())], ["lang", "feature", "n"])

    usable = labelled.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    rows = usable.mapInArrow(count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(pc.unique(rows["lang"]).to_pylist())
    counts = np.zeros((len(languages), FEATURES))
    lang = pc.index_in(rows["lang"], pa.array(languages, pa.string())).to_numpy()
    counts[lang, rows["feature"].to_numpy()] = rows["n"].to_numpy()
    return LanguageModel(languages, counts)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score and languages to every row of docs, from its text alone.

    lang_pred is the language with the largest share of the text and score that share (0 to 1);
    languages lists all languages found. A text that is null or has no letter gets `und`, score 0 and
    no languages, as does every text when the model has learned none. Ties go to the language first
    in the alphabet. Input columns of these three names are replaced.
    """
    added = ("lang_pred", "score", "languages")
    kept = docs.drop(*added)
    names = kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                main, share, found = model.predict(part["text"])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(main, pa.string()), pa.array(share, pa.float64()), pa.array(found, pa.list_(pa.string()))], [*names, *added])

    schema = StructType([*kept.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("languages", ArrayType(StringType()))])
    return kept.mapInArrow(run, schema)
