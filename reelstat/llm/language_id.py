"""Language identification by naive Bayes over hashed character n-grams."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.llm.text import text_slices

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
UNKNOWN = "und"
# Digits and symbols tell nothing about the language: numbers, addresses and markup occur in all.
_NO_LANGUAGE = re.compile(r"""[\s0-9!"#$%&()*+/:;<=>?@\[\\\]^_`{|}~]+""")
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def _grams(texts: list[str]):
    """Per n-gram length: the buckets of all n-grams, and where each text starts.

    Texts are joined by a separator; n-grams that contain one are in bucket
    ``BUCKETS``, which no model counts.
    """
    joined = "\n".join(texts).lower() + "\n\n\n"
    chars = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    hashed = np.zeros(len(chars) - 2, np.uint32)
    broken = np.zeros(len(hashed), bool)
    for n in ORDERS:
        part = chars[n - 1:n - 1 + len(hashed)]
        hashed = (hashed + part) * _FACTORS[n - 1]
        broken |= part == 10
        bucket = (hashed ^ (hashed >> np.uint32(15))) & np.uint32(BUCKETS - 1)
        bucket[broken] = BUCKETS
        yield bucket


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _decoded(texts: list[bytes | None]) -> list[str | None]:
    return [None if t is None else t.decode("utf-8", "replace") for t in texts]


@dataclass
class LanguageModel:
    """Log probabilities: one row per language, one column per bucket.

    ``least_fit`` is the mean log probability per n-gram that a text of each
    language should reach, and ``spread`` the deviation of single n-grams.
    """

    languages: list[str]
    log_prior: np.ndarray
    log_likelihood: np.ndarray
    least_fit: np.ndarray
    spread: np.ndarray

    def _totals(self, texts: list[str]) -> np.ndarray:
        """Log probability of each text, in lower case and on one line, with each language."""
        starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
        total = np.tile(self.log_prior, (len(texts), 1))
        for bucket in _grams(texts):
            for i in range(len(self.languages)):
                total[:, i] += np.add.reduceat(self.log_likelihood[i][bucket], starts, dtype=np.float64)
        return total

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        known = np.array([_has_letter(t) for t in texts], bool)
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if known.any() and self.languages:
            # A line break separates texts, so those inside a text become spaces.
            kept = [t.replace("\n", " ").lower() for t, k in zip(texts, known, strict=True) if k]
            total = self._totals(kept)
            total -= total.max(axis=1, keepdims=True)
            odds = np.exp(total)
            names[known] = np.array(self.languages, object)[odds.argmax(axis=1)]
            scores[known] = odds.max(axis=1) / odds.sum(axis=1)
        return names.tolist(), scores

    def recognises(self, texts: list[str | None]) -> np.ndarray:
        """Whether each text has letters and fits its likeliest language.

        A text fits unless it is below the language's ``least_fit`` by more than
        three standard errors for its length, so short texts get the benefit of
        the doubt. A model without languages recognises every text with letters.
        """
        known = np.array([_has_letter(t) for t in texts], bool)
        if known.any() and self.languages:
            kept = [_NO_LANGUAGE.sub(" ", t).lower() for t, k in zip(texts, known, strict=True) if k]
            total = self._totals(kept)
            best = total.argmax(axis=1)
            chars = np.array([len(t) for t in kept])
            grams = sum(np.maximum(chars + 1 - n, 0) for n in ORDERS)
            fit = (total[np.arange(len(kept)), best] - self.log_prior[best]) / grams
            known[known] = fit + 3 * self.spread[best] / np.sqrt(chars) >= self.least_fit[best]
        return known


def _least_fit(counts: np.ndarray, likelihood: np.ndarray, smoothing: float) -> tuple[np.ndarray, np.ndarray]:
    """Halfway between how a language's own texts fit it and how those of the nearest other language do.

    Own n-grams are judged as if each had not been learnt from. With one
    language, evenly spread n-grams stand for the others.
    """
    size = counts.sum(axis=1)
    own = (counts * np.log(np.maximum(counts - 1, 0) + smoothing)).sum(axis=1) / np.maximum(size, 1)
    own -= np.log(size + smoothing * BUCKETS)
    least, spread = np.full(len(size), -np.inf), np.zeros(len(size))
    for i in np.flatnonzero(size):
        others = np.exp(np.delete(likelihood, i, axis=0)) if len(size) > 1 else np.full((1, BUCKETS), 1 / BUCKETS)
        fits = others @ likelihood[i]
        nearest = fits.argmax()
        least[i] = min(own[i], (own[i] + fits[nearest]) / 2)
        spread[i] = np.sqrt(others[nearest] @ (likelihood[i] - fits[nearest])**2)
    return least, spread


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       per_language: int = 5000, smoothing: float = 0.5) -> LanguageModel:
    """Count n-grams in a bounded sample of labelled texts.

    Up to about ``per_language`` texts of each language are used, chosen by a
    hash of the text; the prior comes from all labelled rows. Rows whose label
    or text is null are left out. With no labelled rows the model has no
    languages and predicts ``und``.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        "lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((0, BUCKETS + 1)), np.zeros(0), np.zeros(0))
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    wanted = F.lit(False)
    for lang, size in sizes.items():
        wanted = wanted | ((F.col("lang") == lang) & (place < math.ceil(1_000_000 * min(1.0, per_language / size))))

    def count(batches):
        found = {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for first, texts in text_slices(batch.column(1), 1 << 20):
                texts = [t.replace("\n", " ") for t in _decoded(texts)]
                for lang in set(langs[first:first + len(texts)]):
                    own = [t for t, x in zip(texts, langs[first:], strict=False) if x == lang]
                    counts = found.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                    for bucket in _grams(own):
                        counts += np.bincount(bucket, minlength=BUCKETS + 1)
        for lang, counts in found.items():
            filled = np.flatnonzero(counts[:BUCKETS])
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(filled), pa.string()), pa.array(filled), pa.array(counts[filled])],
                ["lang", "bucket", "n"])

    # The sample is bounded, so its counts have at most one row per language and bucket for each of a few tasks.
    counted = (rows.where(wanted).repartition(8).mapInArrow(count, "lang string, bucket long, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    table = np.full((len(languages), BUCKETS), smoothing)
    index = {lang: i for i, lang in enumerate(languages)}
    table[counted["lang"].map(index).to_numpy(int), counted["bucket"].to_numpy(int)] += counted["n"].to_numpy()
    likelihood = np.log(table) - np.log(table.sum(axis=1, keepdims=True))
    prior = np.log([sizes[x] / sum(sizes.values()) for x in languages])
    return LanguageModel(languages, prior, np.pad(likelihood, ((0, 0), (0, 1))).astype(np.float32),
                         *_least_fit(table - smoothing, likelihood, smoothing))


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text: adds ``lang_pred`` and ``score``.

    ``score`` is the model's probability of that language. A text that is null
    or has no letter gets ``und`` with score 0. Ties go to the first language
    in alphabetical order. One row per input row, with all its columns; input
    columns named ``lang_pred`` or ``score`` are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    held = docs.sparkSession.sparkContext.broadcast(model)
    at, columns = docs.columns.index(text_col), [*docs.columns, "lang_pred", "score"]

    def run(batches):
        for batch in batches:
            for first, texts in text_slices(batch.column(at), 1 << 20):
                names, scores = held.value.predict(_decoded(texts))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(first, len(texts)).columns, pa.array(names, pa.string()), pa.array(scores)], columns)

    return docs.mapInArrow(run, T.StructType([
        *docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))


def keep_recognised(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows whose text has letters and fits one of the model's languages, with all columns."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            for first, texts in text_slices(batch.column(at), 1 << 20):
                yield batch.slice(first, len(texts)).filter(pa.array(held.value.recognises(_decoded(texts))))

    return docs.mapInArrow(run, docs.schema)
