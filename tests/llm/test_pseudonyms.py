"""Tests for format-preserving pseudonymization. The key and all PII here are synthetic."""

from __future__ import annotations

import re
from datetime import date, datetime
from functools import cache

import pytest

from redeemcast.llm import queries
from redeemcast.llm.feistel import Permutation
from redeemcast.llm.pseudonyms import pseudonymize, replace_pii
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    get_executed_plan,
    prose,
)

KEY = b"made up for the tests"
VALID_PII = [
    ("card", "4111111111111111"),
    ("card", "5500-0055-5555-5559"),
    ("card", "3782 822463 10005"),
    ("iban", "GB82WEST12345698765432"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("ssn", "219-09-9999"),
    ("phone", "+1 (274) 555-0129"),
    ("phone", "274.555.0129"),
    ("phone", "+1 (017) 555-0113"),
    ("phone", "+44 20 7946 0958"),
    ("phone", "+49 30 23125 000"),
    ("ipv4", "192.0.2.44"),
    ("date", "1984-02-29"),
    ("date", "29.02.1984"),
    ("email", "Jo.Doe+7@mail.example.com"),
]
INVALID_PII = """4111111111111112 GB83WEST12345698765432 666-12-3456 999.1.1.1 1.2.3.4.5 1983-02-29
    0.4111111111111111 x4111111111111111 2745550129 3.14159 +12 me@home 12:30 2024""".split()


def pseudonymise_text(text: str, key: bytes = KEY, step: int = 1) -> str:
    return replace_pii(text, Permutation(key, step))[0]


def shape(text: str) -> str:
    return re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000])
def test_permutation_is_bijective_with_no_fixed_points(size):
    permuted = [Permutation(KEY).of_number(number, size, "t") for number in range(size)]
    assert sorted(permuted) == list(range(size))
    assert size == 1 or all(mapped != number for number, mapped in enumerate(permuted))
    assert [Permutation(KEY, -1).of_number(n, size, "t") for n in permuted] == list(
        range(size)
    )


@pytest.mark.parametrize(("kind", "value"), VALID_PII)
def test_pseudonym_is_valid_and_preserves_format(kind, value):
    text = f"é, ({value})."
    result, spans = replace_pii(text, Permutation(KEY))
    assert spans == [(kind, 4, 4 + len(value))]
    assert result != text and shape(result) == shape(text)
    assert pseudonymise_text(result, step=-1) == text
    assert pseudonymise_text(text, b"another key") != result


def test_non_latin_email_pseudonym_preserves_script():
    result = pseudonymise_text("Иван@example.com")
    assert re.fullmatch(
        "[\u0400-\u047f]{4}@example.com", result
    ) and not result.startswith("Иван")
    assert pseudonymise_text(result, step=-1) == "Иван@example.com"


def test_pseudonyms_pass_independent_luhn_and_iban_checksums():
    card = [int(digit) for digit in pseudonymise_text("4111111111111111")]
    assert (
        sum(card[1::2]) + sum(2 * digit - 9 * (digit > 4) for digit in card[::2])
    ) % 10 == 0
    iban = pseudonymise_text("DE89370400440532013000")
    assert int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1


@pytest.mark.parametrize("value", INVALID_PII)
def test_invalid_pii_is_unchanged(value):
    assert replace_pii(f"see {value} here", Permutation(KEY)) == (
        f"see {value} here",
        [],
    )


@pytest.mark.parametrize(
    ("before", "value", "after"),
    [
        ("since 2024 ", "4111 1111 1111 1111", ""),
        ("", "4111 1111 1111 1111", " 0925"),
        ("", "BE68 5390 0754 7034", " EUR"),
        ("", "AT61 1904 3002 3457 3201", " 2024 BIC"),
        ("", "4111111111111111", "/12/27"),
        ("", "+44 20 7946 0958", " 24 hours"),
        ("AB34 ", "BE68 5390 0754 7034", ""),
    ],
)
def test_pii_is_detected_despite_adjacent_tokens(before, value, after):
    assert pseudonymise_text(value) != value
    assert (
        pseudonymise_text(before + value + after)
        == before + pseudonymise_text(value) + after
    )


def test_pseudonyms_are_consistent_across_formats():
    assert pseudonymise_text("4111 1111 1111 1111").replace(
        " ", ""
    ) == pseudonymise_text("4111111111111111")
    assert (
        pseudonymise_text("274-555-0129").replace("-", "")
        == pseudonymise_text("+12745550129")[2:]
    )
    assert pseudonymise_text("JO@EXAMPLE.COM").lower() == pseudonymise_text(
        "jo@example.com"
    )
    date_formats = ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %b %Y")
    dates = {
        datetime.strptime(pseudonymise_text(f"{date(1990, 12, 24):{fmt}}"), fmt)
        for fmt in date_formats
    }
    assert len(dates) == 1


def test_date_pseudonyms_are_bijective_over_two_centuries_in_every_format(monkeypatch):
    monkeypatch.setattr(Permutation, "of_number", cache(Permutation.of_number))
    ordinals = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
    numeric_formats = "%Y-%m-%d %d.%m.%Y %m/%d/%Y %d/%m/%Y %d-%m-%Y %m-%d-%Y".split()
    for fmt in [*numeric_formats, "%d %B %Y"]:
        formatted = [f"{date.fromordinal(ordinal):{fmt}}" for ordinal in ordinals]
        pseudonymized, _ = replace_pii("; ".join(formatted), Permutation(KEY), {"date"})
        restored, _ = replace_pii(pseudonymized, Permutation(KEY, -1), {"date"})
        original, pseudonymized, restored = (
            [date_str.lstrip("0") for date_str in dates]
            for dates in (formatted, pseudonymized.split("; "), restored.split("; "))
        )
        assert sorted(pseudonymized) == sorted(original) and restored == original
        assert all(before != after for before, after in zip(original, pseudonymized))


def test_date_ranges_and_ordinal_suffixes_are_pseudonymized():
    start = pseudonymise_text("1990-05-03")
    end = pseudonymise_text("1990-06-01")
    assert pseudonymise_text("1990-05-03-1990-06-01") == f"{start}-{end}"
    pseudonym = pseudonymise_text("May 3rd, 1990")
    assert (
        re.sub(r"(?<=\d)[a-z]{2}", "", pseudonym)
        == pseudonymise_text("May 3, 1990")
        != "May 3, 1990"
    )
    assert pseudonymise_text(pseudonym, step=-1) == "May 3rd, 1990"


def test_variable_length_phone_pseudonym_is_unaffected_by_trailing_number():
    assert pseudonymise_text("+49 30 23125 000 24 hours").startswith(
        pseudonymise_text("+49 30 23125 000")
    )


def test_span_offsets_account_for_text_length_changes(spark):
    text = f"{prose(0, 50_000)} born 1 May 1990, 😀 mail jo@example.com from 192.0.2.44"
    docs = make_documents(spark, [text, "jo@example.com"])
    (long_doc,), (short_doc,) = docs.select(
        pseudonymize("text", KEY, {"date", "email"})
    ).collect()
    values = [long_doc.text[span.start : span.end] for span in long_doc.spans]
    assert values == [
        pseudonymise_text("1 May 1990"),
        short_doc.text,
    ] and long_doc.text.endswith("192.0.2.44")


def test_pseudonymized_documents_query_changes_only_pii(spark, medium_dir):
    pii_pattern = re.compile(r"[\w.]+@[\w.]+|\+1 \(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+")
    result_df = queries.pseudonymized_documents(spark, medium_dir)
    docs = queries.read_table(spark, medium_dir, "documents")
    original_texts = dict(docs.select("doc_id", "text").collect())
    assert "Exchange" not in get_executed_plan(result_df)
    rows = result_df.collect()
    assert len(rows) == len(original_texts) and sum(row.n_pii for row in rows) > 20
    for row in rows:
        original = reconstructed = original_texts[row.doc_id]
        assert not any(value in row.text for value in pii_pattern.findall(original))
        for _, start, end in row.spans:
            reconstructed = (
                reconstructed[:start] + row.text[start:end] + reconstructed[end:]
            )
        assert reconstructed == row.text


def test_pseudonymize_handles_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    rows = docs.select("text", pseudonymize("text", KEY)).collect()
    assert len(rows) == 10 and all(result == (text, []) for text, result in rows)
    assert docs.limit(0).select(pseudonymize("text", KEY)).collect() == []
    assert (
        pseudonymise_text("1" * 100_000 + " a." * 30_000)
        == "1" * 100_000 + " a." * 30_000
    )
    with pytest.raises(ValueError):
        pseudonymize("text", b"")
