"""Format-preserving pseudonymization of PII.

A pseudonym depends only on the value and the key, so the mapping is consistent across documents,
tasks and runs without a lookup table or a shuffle. Distinct values get distinct pseudonyms.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from redeemcast.llm.batches import map_values
from redeemcast.llm.columns import or_empty
from redeemcast.llm.feistel import Permutation
from redeemcast.llm.personal_data import PII_FORMATS, PII_KINDS, PiiFormat

_RESULT_SCHEMA = (
    "struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>"
)


def pseudonymize(
    text: Column | str, key: bytes, kinds: Collection[str] = PII_KINDS
) -> Column:
    """Return a struct of the pseudonymized `text` and the replaced `spans` (`kind`, `start`, `end`).

    Supported `kinds` are "card", "iban", "ssn", "phone", "ipv4", "date" and "email". Only values
    that pass validation (Luhn, mod 97, range or calendar checks) are replaced, and their
    pseudonyms are also valid. Spans are zero-based code point offsets into the output text.
    Anyone with `key` can reverse the replacement.

    Null text stays null and, like empty text, has no spans. Text is never truncated. Only the
    given column is read, so other columns, duplicate rows and empty input need no special
    handling. When two matches overlap, the one listed first in `PII_FORMATS` takes precedence.
    """
    if not key or not PII_KINDS.issuperset(kinds):
        raise ValueError(
            f"Pseudonyms need a key, and kinds from among {sorted(PII_KINDS)}."
        )
    permutation = Permutation(key)

    def feistel_pseudonyms(value: pa.Scalar) -> tuple:
        if not value.is_valid:
            return None, []
        new_text, spans = replace_pii(value.as_py(), permutation, kinds)
        return new_text if spans else None, spans

    # To limit serialization, send Python only texts with a digit or @ and return only changed ones.
    candidate_text = F.when(F.rlike(text, F.lit("[0-9@]")), or_empty(text))
    result = map_values(candidate_text, feistel_pseudonyms, _RESULT_SCHEMA)
    return F.struct(
        F.coalesce(result.text, text).alias("text"), result.spans.alias("spans")
    )


def replace_pii(
    text: str, permutation: Permutation, kinds: Collection[str] = PII_KINDS
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return `text` with valid PII replaced, and the kind and output span of each replacement."""
    replacements, masked_text = [], text
    for pii_format in (fmt for fmt in PII_FORMATS if fmt.kind in kinds):
        if matches := list(_iter_replacements(masked_text, pii_format, permutation)):
            replacements += [(*match, pii_format.kind) for match in matches]
            masks = ((start, end, "\0" * (end - start)) for start, end, _ in matches)
            masked_text = _apply_replacements(masked_text, masks)

    replacements.sort()
    spans, offset = [], 0
    for start, end, pseudonym, kind in replacements:
        spans.append((kind, start + offset, start + offset + len(pseudonym)))
        offset += len(pseudonym) - (end - start)
    return (
        _apply_replacements(text, (replacement[:3] for replacement in replacements)),
        spans,
    )


def _iter_replacements(
    text: str, pii_format: PiiFormat, permutation: Permutation
) -> Iterator[tuple[int, int, str]]:
    """Yield (start, end, pseudonym) for each valid match of one format, in order.

    A match may fail validation only because it captured an adjacent word or number, so it is
    retried with its trailing space-separated groups removed. If that fails too, the search
    resumes one character after the start of the match.
    """
    position = 0
    while match := pii_format.pattern.search(text, position):
        start = match.start()
        while match and (pseudonym := pii_format.replace(match, permutation)) is None:
            match = pii_format.pattern.match(
                text, start, max(start, text.rfind(" ", *match.span()))
            )
        if match:
            yield start, match.end(), pseudonym
        position = match.end() if match else start + 1


def _apply_replacements(text: str, replacements: Iterable[tuple[int, int, str]]) -> str:
    parts, position = [], 0
    for start, end, replacement in replacements:
        parts += text[position:start], replacement
        position = end
    return "".join(parts) + text[position:]
