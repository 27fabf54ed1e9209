"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
_DIGEST_BYTES = 16


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return F.array_remove(F.split(or_empty(text), _WHITESPACE_PATTERN), "")


def digest(*cols: Column | str) -> Column:
    """Return a 128-bit hash of a sequence of string columns, treating null as an empty string."""
    *leading, last = map(or_empty, cols)
    encoded = F.concat(*(F.concat_ws(":", F.length(col), col) for col in leading), last)
    return F.substring(F.unhex(F.sha2(encoded, 256)), 1, _DIGEST_BYTES)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    A named column is not enough: Spark inlines its definition into pushed-down filters, and an
    expression inlined into a lambda is re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a generator so that Spark cannot inline and re-evaluate it downstream."""
    return F.explode(F.array(value))


def zip_with_offset(
    items: Column, offset: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply `combine` to each pair of array elements that are `offset` positions apart."""

    def zip_slices(array: Column) -> Column:
        num_pairs = F.greatest(F.size(array) - offset, F.lit(0))
        return F.zip_with(
            F.slice(array, 1, num_pairs), F.slice(array, offset + 1, num_pairs), combine
        )

    return let(items, zip_slices)
