"""Detect licence notices using the Dice coefficient over word bigrams.

A notice is a small part of a document, so templates are matched against passages at any offset,
regardless of line wrapping. Bigram sets of sizes `a` and `b` can reach a coefficient `t` only if
both `a` and their overlap lie between `b * t / (2 - t)` and `b * (2 - t) / t`. These size bounds
prune nearly all templates for a document, and then nearly all passages for a template.
The scan is a single column expression and needs no shuffle.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemcast.llm.columns import let, evaluate_once, or_empty, zip_with_offset
from redeemcast.llm.licence_templates import TEMPLATES, LicenceTemplate

# Matches a word or a number. "Version 2.0", "v. 2" and "2.0" all normalize to "2".
_TOKEN_PATTERN = (
    r"(?:v(?:ersion)?\.?\s{0,9}(?=\d))?(\p{L}+|\d+(?:\.[1-9]\d*)?)(?:\.0\b)?"
)
# Spelling and phrasing variants mapped to their canonical form.
_TEXT_NORMALIZATIONS = {
    "licenc": "licens",
    "gplv": "gpl v",
    "under the terms of": "under",
}
_SPDX = "spdx-license-identifier"
# In an SPDX line, AND/OR introduces another licence, so it is treated like the SPDX tag.
_SPDX_OPERATOR_PATTERN = rf" (?:or|and) (?<={_SPDX}:[^\n]{{0,300}})"
_COMPILED_TEMPLATE_SCHEMA = "licence string, category string, bigrams array<string>, threshold double, fewest int, most int"
_EPSILON = 1e-9


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    threshold: float = 0.85,
) -> DataFrame:
    """Detect the licence notices in each document.

    Returns one row per input row with `doc_id`, the best match's `licence`, `category` and `dice`,
    and `notices`: the passages that score at least `threshold` against a template, in text order.
    Their `first_word` and `last_word` are 1-based positions in the normalized tokens. Overlaps are
    resolved by most `shared` bigrams, then highest `dice`, then licence name. A full licence text
    is therefore identified by its own long passages rather than by another licence it mentions.

    Null texts and texts without a notice get an empty list and null best-match columns. Each text
    is scanned independently and in full, so null or duplicate ids and other columns have no effect.
    Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A Dice threshold lies above 0 and up to 1, not at {threshold}."
        )
    compiled = _compile_templates(docs.sparkSession, templates, threshold)
    vocabulary = sorted(
        {bigram for template in compiled for bigram in template["bigrams"]}
    )
    templates_col = F.from_json(
        F.lit(json.dumps(compiled)), f"array<struct<{_COMPILED_TEMPLATE_SCHEMA}>>"
    )

    def detect_notices(bigrams: Column) -> Column:
        vocab_positions = F.transform(
            bigrams, lambda bigram, pos: F.when(bigram.isin(vocabulary), pos)
        )
        return let(
            F.array_compact(vocab_positions),
            lambda positions: _find_notices(bigrams, positions, templates_col),
        )

    notices_df = docs.select(
        "doc_id",
        evaluate_once(let(_extract_bigrams("text"), detect_notices)).alias("notices"),
    )
    best_notice = F.array_max(F.transform("notices", _coverage_sort_key)).notice
    summary_cols = (
        best_notice[name].alias(name) for name in ("licence", "category", "dice")
    )
    return notices_df.select("doc_id", *summary_cols, "notices")


def _extract_bigrams(text: Column | str) -> Column:
    """Extract lowercase word bigrams, ignoring punctuation and applying `_TEXT_NORMALIZATIONS`."""

    def expand_spdx_operators(normalized: Column) -> Column:
        expanded = F.regexp_replace(normalized, _SPDX_OPERATOR_PATTERN, f" {_SPDX} ")
        return F.when(normalized.contains(_SPDX), expanded).otherwise(normalized)

    normalized = F.lower(or_empty(text))
    for variant, canonical in _TEXT_NORMALIZATIONS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(canonical))
    tokens = F.regexp_extract_all(
        let(normalized, expand_spdx_operators), F.lit(_TOKEN_PATTERN), 1
    )
    return zip_with_offset(
        tokens, 1, lambda left, right: F.concat(left, F.lit(" "), right)
    )


def _compile_templates(
    spark: SparkSession, templates: Sequence[LicenceTemplate], threshold: float
) -> list[dict]:
    """Compute each template's bigrams and size bounds, using the same normalization as documents."""
    texts = F.from_json(F.lit(json.dumps([t.text for t in templates])), "array<string>")
    bigram_sets = F.transform(
        texts, lambda text: F.array_distinct(_extract_bigrams(text))
    )
    ratio = threshold / (2 - threshold)
    compiled = []
    for template, bigrams in zip(
        templates, spark.range(1).select(bigram_sets).first()[0]
    ):
        if not bigrams:
            raise ValueError(f"A template needs at least two words: {template}")
        compiled.append(
            {
                "licence": template.licence,
                "category": template.category,
                "bigrams": bigrams,
                "threshold": threshold,
                "fewest": math.ceil(len(bigrams) * ratio - _EPSILON),
                "most": math.floor(len(bigrams) / ratio + _EPSILON),
            }
        )
    return compiled


def _find_notices(
    bigrams: Column, vocab_positions: Column, templates: Column
) -> Column:
    """Return the non-overlapping template matches in a document.

    `vocab_positions` holds the positions of the bigrams that occur in any template.
    """

    def filter_candidates(doc_bigrams: Column) -> Column:
        def has_min_overlap(template: Column) -> Column:
            overlap = F.size(F.array_intersect(doc_bigrams, template.bigrams))
            return (F.size(doc_bigrams) >= template.fewest) & (
                overlap >= template.fewest
            )

        return F.filter(templates, has_min_overlap)

    def match_template(template: Column) -> Column:
        hits = F.filter(
            vocab_positions,
            lambda pos: F.array_contains(template.bigrams, bigrams[pos]),
        )
        matches = let(
            hits,
            lambda positions: _find_matching_passages(bigrams, positions, template),
        )
        return let(
            matches,
            lambda notices: _remove_overlaps(notices, merit=lambda notice: notice),
        )

    candidates = let(
        F.array_distinct(F.transform(vocab_positions, lambda pos: bigrams[pos])),
        filter_candidates,
    )
    matches = F.flatten(F.transform(candidates, match_template))
    return let(
        matches, lambda notices: _remove_overlaps(notices, merit=_coverage_sort_key)
    )


def _find_matching_passages(bigrams: Column, hits: Column, template: Column) -> Column:
    """Return the best passage starting at each run of consecutive `hits`, if it meets the threshold.

    Including an adjacent hit never lowers the coefficient, so passages end at run boundaries.
    """

    def find_best_passage(start_pos: Column, start_idx: Column) -> Column:
        def is_passage_end(end_idx: Column) -> Column:
            length = hits[end_idx] - start_pos + 1
            is_run_end = ~F.get(hits, end_idx + 1).eqNullSafe(hits[end_idx] + 1)
            return (length == template.most) | ((length < template.most) & is_run_end)

        min_end_idx = start_idx + template.fewest - 1
        max_end_idx = F.least(start_idx + template.most, F.size(hits)) - 1
        is_run_start = ~F.get(hits, start_idx - 1).eqNullSafe(start_pos - 1)
        has_enough_hits = F.get(hits, min_end_idx) - start_pos < template.most
        end_indices = F.filter(F.sequence(min_end_idx, max_end_idx), is_passage_end)
        scored = F.transform(
            end_indices,
            lambda end_idx: _score_passage(bigrams, start_pos, hits[end_idx], template),
        )
        return F.when(is_run_start & has_enough_hits, F.array_max(scored))

    return F.array_compact(F.transform(hits, find_best_passage))


def _score_passage(
    bigrams: Column, start_pos: Column, end_pos: Column, template: Column
) -> Column:
    """Return a notice struct that sorts by Dice score, or null if the score is below the threshold."""

    def build_notice(passage: Column) -> Column:
        shared_count = F.size(F.array_intersect(passage, template.bigrams))
        total_count = F.size(passage) + F.size(template.bigrams)
        notice = F.struct(
            (2 * shared_count / total_count).alias("dice"),
            shared_count.alias("shared"),
            template.licence.alias("licence"),
            template.category.alias("category"),
            (start_pos + 1).alias("first_word"),
            (end_pos + 2).alias("last_word"),
        )
        return F.when(2 * shared_count / total_count >= template.threshold, notice)

    passage_bigrams = F.transform(
        F.sequence(start_pos, end_pos), lambda pos: bigrams[pos]
    )
    return let(F.array_distinct(passage_bigrams), build_notice)


def _coverage_sort_key(notice: Column) -> Column:
    """Return a sort key that ranks matches across templates by shared bigram count.

    Matches for a single template are ranked by `dice` instead.
    """
    return F.struct(notice.shared.alias("shared"), notice.alias("notice"))


def _remove_overlaps(notices: Column, merit: Callable[[Column], Column]) -> Column:
    """Scan notices by start position, keeping the one with the higher `merit` when two overlap."""

    def merge_notice(acc: Column, notice: Column) -> Column:
        previous = F.try_element_at(acc, F.lit(-1))
        replaced = F.array_append(F.slice(acc, 1, F.size(acc) - 1), notice)
        resolved = F.when(merit(notice) > merit(previous), replaced).otherwise(acc)
        overlaps = notice.first_word < previous.last_word
        return F.when(overlaps, resolved).otherwise(F.array_append(acc, notice))

    sorted_notices = F.array_sort(
        notices, lambda left, right: left.first_word - right.first_word
    )
    return F.aggregate(sorted_notices, F.slice(notices, 1, 0), merge_notice)
