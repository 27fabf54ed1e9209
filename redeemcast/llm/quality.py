"""Document quality filtering with fixed thresholds and rules learned from labelled examples.

Statistics and rules are both column expressions, so evaluating a corpus takes one scan and no
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemcast.llm.columns import (
    WORD_PATTERN,
    let,
    evaluate_once,
    or_empty,
    split_words,
    zip_with_offset,
)
from redeemcast.llm.decision_list import (
    StoppingCriteria,
    DecisionList,
    learn_decision_list,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WINDOW_DOUBLINGS = 3
_WINDOW_WORDS = 2**_WINDOW_DOUBLINGS
_CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"\p{Nd}",
    "n_punctuation": r"\p{P}",
}
# Features available to rules in addition to n_words, as name: (numerator, denominator).
_RATIO_FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
}


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    criteria: StoppingCriteria = StoppingCriteria(),
) -> DecisionList:
    """Learn rules that reject documents whose `quality` in `labels` is 0.

    At most `max_examples` labelled documents are sampled by a hash of `doc_id`, which bounds the
    size of the label broadcast. Null ids and labels are ignored, and a document with multiple
    labels gets the lowest. Documents that fail the base checks need no rule and are excluded.
    """
    sampled_labels = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("positive"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("positive", evaluate_once(compute_text_counts("text")).alias("counts"))
        .filter(~_fails_base_checks(F.col("counts")))
        .select(_features(F.col("counts")).alias("features"), "positive")
    )
    # Repartition: the sample is sparse across all input splits, and each training step scans it.
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return learn_decision_list(examples.repartition(parallelism), criteria)


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return `doc_id`, `COUNT_COLUMNS`, `base_failed`, `kept` and the rejecting `rule` per row.

    `base_failed` is true if the text has fewer than `MIN_WORDS` words (including null or empty
    text) or more than `MAX_REPEAT_PERCENT` of its words are in repeated n-grams. Rules apply only
    to the remaining texts. Each row is evaluated independently on its full text, so null ids,
    duplicate ids and extra columns have no effect. Empty input returns no rows.
    """
    counts = F.col("counts")
    with_counts = docs.select(
        "doc_id", evaluate_once(compute_text_counts("text")).alias("counts")
    )
    return with_counts.select(
        "doc_id",
        *(counts[name].alias(name) for name in COUNT_COLUMNS),
        _fails_base_checks(counts).alias("base_failed"),
        _passes_quality_checks(counts, rules).alias("kept"),
        F.when(~_fails_base_checks(counts), rules.first_match(_features(counts))).alias(
            "rule"
        ),
    )


def filter_by_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, preserving all input columns."""
    with_counts = docs.select(
        F.struct("*").alias("row"),
        evaluate_once(compute_text_counts("text")).alias("counts"),
    )
    return with_counts.filter(_passes_quality_checks(F.col("counts"), rules)).select(
        "row.*"
    )


def compute_text_counts(text: Column | str) -> Column:
    """Return a struct of counts over the full text. All counts are 0 for null text.

    `word_chars` counts the code points in words, `n_dup_lines` the non-blank lines that duplicate
    an earlier line, and `n_repeat_words` the words in any 8-gram that occurs more than once.
    """
    text = or_empty(text)

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": _count_duplicates(lines),
        }
        for name, pattern in _CHARACTER_CLASSES.items():
            counts[name] = F.regexp_count(text, F.lit(pattern))
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        split_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _fails_base_checks(counts: Column) -> Column:
    is_repetitive = 100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
    return (counts.n_words < MIN_WORDS) | is_repetitive


def _passes_quality_checks(counts: Column, rules: DecisionList) -> Column:
    return ~_fails_base_checks(counts) & rules.first_match(_features(counts)).isNull()


def _features(counts: Column) -> Column:
    ratios = (
        (counts[numerator] / F.greatest(counts[denominator], F.lit(1))).alias(name)
        for name, (numerator, denominator) in _RATIO_FEATURES.items()
    )
    return F.struct(counts.n_words.alias("n_words"), *ratios)


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are compared by 64-bit hash, and sorted only for the few texts that contain a duplicate.
    """

    def count_from_hashes(hashes: Column) -> Column:
        indexed = F.transform(
            hashes, lambda x, offset: F.struct(x.alias("hash"), offset.alias("at"))
        )
        starts = let(F.sort_array(indexed), _find_repeat_offsets)
        return F.when(
            _count_duplicates(hashes) > 0, let(starts, _count_covered_words)
        ).otherwise(0)

    ngrams = words
    for step in range(_WINDOW_DOUBLINGS):
        ngrams = zip_with_offset(
            ngrams, 2**step, lambda left, right: F.xxhash64(left, right)
        )
    return let(ngrams, count_from_hashes)


def _find_repeat_offsets(ordered: Column) -> Column:
    def is_duplicate(ngram: Column, index: Column) -> Column:
        return ngram.hash.isin(
            F.get(ordered, index - 1).hash, F.get(ordered, index + 1).hash
        )

    return F.sort_array(F.filter(ordered, is_duplicate).at)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at `starts`, without double-counting overlaps.

    Each n-gram is truncated where the next begins. `least` ignores the null after the last one.
    """
    lengths = F.transform(
        starts,
        lambda start, index: F.least(
            F.get(starts, index + 1) - start, F.lit(_WINDOW_WORDS)
        ),
    )
    return F.aggregate(lengths, F.lit(0), lambda total, length: total + length)
