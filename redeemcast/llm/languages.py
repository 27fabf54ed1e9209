"""Identify the languages in a document and estimate their proportions.

A document is modelled as a mixture of languages, each a distribution over hashed character
n-grams. Expectation-maximisation estimates the proportions, and a language is selected only if it
raises the likelihood by more than a penalty. The model follows Lui, Lau and Baldwin, "Automatic
Detection and Language Identification of Multilingual Documents" (2014).
"""

from __future__ import annotations

import math
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemcast.llm.batches import map_partitions, map_values

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
_BUCKETS = 2**_BUCKET_BITS
_BUCKETS_PER_ROW = 2**10
_MAX_BUFFERED_HISTOGRAMS = 64
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Weight of the all-language background distribution, which covers n-grams unseen in a language.
_SMOOTHING = 0.01
_EM_TOLERANCE = 1e-3
_MIXTURE_SCHEMA = "array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """A sparse matrix of n-gram bucket frequencies per language.

    The parallel arrays `buckets`, `users` and `shares` hold each non-zero entry's bucket, index
    into `languages` and smoothed frequency. The per-bucket `background` is added to every language.
    """

    languages: tuple[str, ...]
    buckets: np.ndarray
    users: np.ndarray
    shares: np.ndarray
    background: np.ndarray

    def likelihoods(self) -> np.ndarray:
        """Return the probability of each bucket (rows) in each language (columns)."""
        table = np.repeat(self.background[:, None], len(self.languages), axis=1)
        table[self.buckets, self.users] += self.shares
        return table


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model by counting the n-grams of each full `text`, grouped by `lang`.

    Rows with a null language or no letters are skipped, and duplicate rows are counted each time.
    Empty input yields a model with no languages. Each language takes at most 1 MB, regardless of
    corpus size.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select("lang", "text")
    letter_mask = _build_letter_mask()

    def count_ngrams(rows: Iterator[dict]) -> Iterator[tuple]:
        histograms = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
        for row in rows:
            if _has_letter(row["text"]):
                np.add.at(
                    histograms[row["lang"]],
                    _hash_ngrams(row["text"], letter_mask).astype(np.intp),
                    1,
                )
            if len(histograms) > _MAX_BUFFERED_HISTOGRAMS:
                yield from _iter_count_rows(*histograms.popitem())
        for lang, histogram in histograms.items():
            yield from _iter_count_rows(lang, histogram)

    by_language = (
        map_partitions(
            labelled,
            count_ngrams,
            "lang string, bucket array<int>, count array<bigint>",
        )
        .select("lang", F.inline(F.arrays_zip("bucket", "count")))
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .groupBy("lang")
        .agg(F.collect_list(F.struct("bucket", "count")).alias("used"))
        .select("lang", "used.bucket", "used.count")
    )
    distributions = {
        lang: (
            np.array(buckets, np.int32),
            np.divide(counts, sum(counts)).astype(np.float32),
        )
        for lang, buckets, counts in by_language.toLocalIterator(
            prefetchPartitions=True
        )
    }
    return _build_smoothed_model(dict(sorted(distributions.items())))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 8.0
) -> DataFrame:
    """Return each row's `doc_id`, primary language `lang_pred`, its share `score`, and `mixture`.

    `mixture` lists the selected languages by descending share, then by name. Each language costs
    `penalty` times the log of the text's n-gram count. The default is well above the 0.5 of the
    Bayesian information criterion, because overlapping n-grams are not independent observations.

    The result is "und", 0 and an empty list if the text is null or has no letters, or if the model
    has no languages. Predictions depend only on the text, which is never truncated, so null or
    duplicate ids and other columns have no effect. Empty input yields no rows.
    """
    languages = model.languages
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"model": model, "alphabet": _build_letter_mask()}
    )

    def predict_mixture(value: pa.Scalar) -> list[tuple[str, float]]:
        text = value.as_py()
        if not languages or not _has_letter(text):
            return []
        # Workers cache broadcast values, so each builds the dense likelihood table only once.
        state = broadcast_state.value
        if "table" not in state:
            state["table"] = state["model"].likelihoods()
        buckets, counts = np.unique(
            _hash_ngrams(text, state["alphabet"]), return_counts=True
        )
        shares = infer_mixture(state["table"].take(buckets, axis=0), counts, penalty)
        return [
            (languages[i], shares[i])
            for i in np.argsort(-shares, kind="stable")
            if shares[i]
        ]

    mixture = map_values("text", predict_mixture, _MIXTURE_SCHEMA)
    primary = F.get("mixture", 0)
    return docs.select("doc_id", mixture.alias("mixture")).select(
        "doc_id",
        F.coalesce(primary.lang, F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce(primary.share, F.lit(0.0)).alias("score"),
        "mixture",
    )


def infer_mixture(
    likelihoods: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Estimate each language's share of a text from the `counts` of its distinct n-grams (rows).

    Stepwise selection starts from the best single language and adds or removes one at a time while
    the penalised likelihood improves. Unselected languages get a share of 0.
    """
    likelihoods, total = likelihoods.astype(np.float64), counts.sum()
    frequencies = counts / total
    cost = penalty * math.log(total) / total

    def fit_subset(languages: list[int]) -> tuple[float, list[int], np.ndarray]:
        subset = likelihoods[:, languages]
        shares = _run_em(subset, frequencies)
        return (
            frequencies @ np.log(subset @ shares) - cost * len(languages),
            languages,
            shares,
        )

    monolingual_scores = frequencies @ np.log(likelihoods)
    best_score, selected, shares = (
        monolingual_scores.max() - cost,
        [int(monolingual_scores.argmax())],
        np.ones(1),
    )
    while True:
        # Upper bound on the gain from adding each language, by Jensen's inequality.
        max_gains = np.log(
            (frequencies / (likelihoods[:, selected] @ shares)) @ likelihoods
        )
        candidates = np.flatnonzero(max_gains > cost).tolist() + (
            selected if len(selected) > 2 else []
        )
        trials = (
            fit_subset(sorted({*selected} ^ {language})) for language in candidates
        )
        best_trial = max(trials, key=itemgetter(0), default=None)
        if best_trial is None or best_trial[0] <= best_score:
            return np.bincount(selected, shares, len(monolingual_scores))
        best_score, selected, shares = best_trial


def _iter_count_rows(lang: str, histogram: np.ndarray) -> Iterator[tuple]:
    nonzero_buckets = np.flatnonzero(histogram).astype(np.int32)
    for start in range(0, len(nonzero_buckets), _BUCKETS_PER_ROW):
        buckets = nonzero_buckets[start : start + _BUCKETS_PER_ROW]
        yield lang, buckets, histogram[buckets]


def _build_smoothed_model(
    distributions: dict[str, tuple[np.ndarray, np.ndarray]],
) -> LanguageModel:
    """Build a smoothed model from each language's buckets and their frequencies."""
    empty_arrays = np.empty(0, np.int32), np.empty(0, np.float32)
    buckets, frequencies = map(
        np.concatenate, zip(empty_arrays, *distributions.values())
    )
    sizes = [len(nonzero_buckets) for nonzero_buckets, _ in distributions.values()]
    language_indices = np.repeat(np.arange(len(distributions), dtype=np.int32), sizes)
    background = (np.bincount(buckets, frequencies, _BUCKETS) + 1 / _BUCKETS) / (
        len(distributions) + 1
    )
    return LanguageModel(
        languages=tuple(distributions),
        buckets=buckets,
        users=language_indices,
        shares=(1 - _SMOOTHING) * frequencies,
        background=(_SMOOTHING * background).astype(np.float32),
    )


def _run_em(likelihoods: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """Estimate mixture shares by expectation-maximisation.

    Each step sets a language's share to its mean responsibility. The loop terminates because the
    likelihood is bounded and a step that changes a share by d raises it by at least 2 d^2.
    """
    shares = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    while True:
        previous = shares
        shares = shares * ((frequencies / (likelihoods @ shares)) @ likelihoods)
        if np.abs(shares - previous).max() < _EM_TOLERANCE:
            return shares / shares.sum()


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _hash_ngrams(text: str, letter_mask: np.ndarray) -> np.ndarray:
    """Hash the lowercased text's n-grams into buckets, collapsing non-letter runs to one separator."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    in_word = letter_mask.take(code_points)
    keep_mask = in_word | np.concatenate(([True], in_word[:-1]))
    chars = (code_points * in_word)[keep_mask] + np.uint32(1)
    hashes = [chars * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_LENGTH):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            ((prefix_hashes ^ (prefix_hashes >> 15)) + chars[length:])
            * _HASH_MULTIPLIER
        )
    return np.concatenate(hashes) >> (32 - _BUCKET_BITS)


@cache
def _build_letter_mask() -> np.ndarray:
    """Build a boolean mask of Unicode letters and combining marks, indexed by code point."""
    code_points = range(sys.maxunicode + 1)
    return np.array(
        [unicodedata.category(chr(code_point))[0] in "LM" for code_point in code_points]
    )
