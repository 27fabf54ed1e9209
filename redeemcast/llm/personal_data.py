"""Detection patterns, validation and format-preserving pseudonymization for each PII format.

Each format's `_replace_*` function returns the pseudonym for a match, or None if it is invalid.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from string import ascii_uppercase
from typing import NamedTuple
from unicodedata import category

from redeemcast.llm.feistel import Permutation

_MONTHS = (
    """January February March April May June July August September October November
    December""".split()
)
_MONTH_NAME_PATTERN = "|".join(f"{name[:3]}(?:{name[3:]})?" for name in _MONTHS)
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_NORTH_AMERICAN_PARTS = (range(200, 1000), range(200, 1000), range(10_000))
# Country calling codes of one and two digits; all others have three.
_COUNTRY_CODE_PATTERN = re.compile(
    r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
)
# Country codes, keyed by the maximum length of their national numbers.
_COUNTRY_CODES_BY_PHONE_LENGTH = {
    8: "45 47 65",
    9: "27 31 32 33 34 41 48 61",
    10: "1 7 30 44 52 81 90 91",
    11: "55 86",
}
_PHONE_LENGTH_BY_COUNTRY_CODE = {
    code: length
    for length, codes in _COUNTRY_CODES_BY_PHONE_LENGTH.items()
    for code in codes.split()
}
_SHORTEST_PHONE, _LONGEST_PHONE = 8, 15


class PiiFormat(NamedTuple):
    kind: str
    pattern: re.Pattern
    replace: Callable[[re.Match, Permutation], str | None]


def _replace_email(match: re.Match, permutation: Permutation) -> str:
    """Permute the local part's letters and digits within their classes, keeping the domain."""
    local, domain = match["local"], match["domain"]
    lowercased = [char.lower() if char.isascii() else char for char in local]
    permuted = permutation.of_choices(
        lowercased, list(map(_get_character_class, lowercased)), f"@{domain.lower()}"
    )
    case_restored = (
        new.upper() if old in ascii_uppercase else new
        for old, new in zip(local, permuted)
    )
    return f"{''.join(case_restored)}@{domain}"


def _replace_iban(match: re.Match, permutation: Permutation) -> str | None:
    """Permute the account number and recompute the check digits, keeping the country code."""
    iban = match[0].replace(" ", "")
    country, account = iban[:2], iban[4:]
    if iban[2:4] != _iban_check_digits(country, account):
        return None
    choices = list(map(_get_character_class, account))
    account = "".join(permutation.of_choices(account, choices, f"iban {country}"))
    return _fill_layout(
        match[0], country + _iban_check_digits(country, account) + account, "[A-Z0-9]"
    )


def _replace_card(match: re.Match, permutation: Permutation) -> str | None:
    """Permute a card number, keeping the leading network digit and recomputing the Luhn digit."""
    number = _extract_digits(match[0])
    if (len(number) != 16 and number[0] not in "23456") or number[
        -1
    ] != _luhn_check_digit(number[:-1]):
        return None
    payload = number[0] + _permute_digits(
        number[1:-1], permutation, f"card {number[0]}"
    )
    return _fill_layout(match[0], payload + _luhn_check_digit(payload))


def _replace_ssn(match: re.Match, permutation: Permutation) -> str | None:
    return _replace_parts(match, _SSN_PARTS, permutation, "ssn")


def _replace_north_american_phone(
    match: re.Match, permutation: Permutation
) -> str | None:
    return _replace_parts(match, _NORTH_AMERICAN_PARTS, permutation, "phone")


def _replace_international_phone(
    match: re.Match, permutation: Permutation
) -> str | None:
    """Permute a phone number, preserving its country code and whether it is valid in North America.

    A number ends at the first space after it reaches its country's full length. For countries
    with variable lengths the end is ambiguous, so digits beyond the minimum phone length never
    affect earlier digits of the pseudonym.
    """
    number = _extract_digits(match[0])
    if not _SHORTEST_PHONE <= len(number) <= _LONGEST_PHONE:
        return None
    country = _COUNTRY_CODE_PATTERN.match(number)[0]
    end = _SHORTEST_PHONE
    if country in _PHONE_LENGTH_BY_COUNTRY_CODE:
        end = len(country) + _PHONE_LENGTH_BY_COUNTRY_CODE[country]
        if len(_extract_digits(match[0].rpartition(" ")[0])) >= end:
            return None
    national_digits = number[len(country) : end]
    while True:
        national_digits = _permute_digits(
            national_digits, permutation, f"phone {country}"
        )
        digits = country + national_digits
        for index in range(end, len(number)):
            plaintext_prefix = number[:index] if permutation.step > 0 else digits
            digits += _permute_digits(
                number[index], permutation, f"phone {plaintext_prefix}"
            )
        pseudonym = _fill_layout(match[0], digits)
        if (
            not _NORTH_AMERICAN_PHONE_PATTERN.fullmatch(pseudonym)
            or digits[:end] == number[:end]
        ):
            return pseudonym


def _replace_ipv4(match: re.Match, permutation: Permutation) -> str | None:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    choices = [_OCTETS_BY_LENGTH[len(octet)] for octet in match.groups()]
    return _replace_parts(match, choices, permutation, "ipv4")


def _replace_date(match: re.Match, permutation: Permutation) -> str | None:
    """Permute a date within 1900-2099, preserving its format.

    Equal dates map to the same date in every format. Ambiguous dates (day <= 12) map only to
    ambiguous dates, and unambiguous ones only to unambiguous ones. A pseudonym is therefore parsed
    in the same day/month order as the original, and distinct dates never collide.
    """
    groups = match.groupdict()
    month_abbrs = [month_name[:3] for month_name in _MONTHS]
    is_numeric = groups["month"].isdigit()
    month = (
        int(groups["month"])
        if is_numeric
        else month_abbrs.index(groups["month"][:3]) + 1
    )
    try:
        dt = date(int(groups["year"]), month, int(groups["day"]))
    except ValueError:
        return None
    n_days = (_LAST_DAY - _FIRST_DAY).days + 1
    is_ambiguous = dt.day <= len(_MONTHS)
    while True:
        dt = _FIRST_DAY + timedelta(
            permutation.of_number((dt - _FIRST_DAY).days, n_days, "date")
        )
        if (dt.day <= len(_MONTHS)) == is_ambiguous:
            break

    is_unpadded = 1 in (len(groups["day"]), len(groups["month"]))
    width = (
        2 if (is_numeric and not is_unpadded) or groups["day"].startswith("0") else 1
    )
    month_name = (_MONTHS if groups["month"] in _MONTHS else month_abbrs)[dt.month - 1]
    fields = {
        "year": str(dt.year),
        "month": f"{dt.month:0{width}}" if is_numeric else month_name,
        "day": f"{dt.day:0{width}}",
    }
    if groups.get("ordinal"):
        last_digit = 0 if 10 < dt.day < 20 else dt.day % 10
        fields["ordinal"] = {1: "st", 2: "nd", 3: "rd"}.get(last_digit, "th")
    return _replace_groups(match, fields)


def _replace_parts(
    match: re.Match, choices, permutation: Permutation, tweak: str
) -> str | None:
    """Permute numeric capture groups within `choices`, or return None if any is out of range."""
    values = [int(part) for part in match.groups()]
    if not all(value in allowed for value, allowed in zip(values, choices)):
        return None
    permuted = enumerate(permutation.of_choices(values, choices, tweak), 1)
    return _replace_groups(
        match, {group: f"{value:0{len(match[group])}}" for group, value in permuted}
    )


def _replace_groups(match: re.Match, replacements: dict) -> str:
    text = match[0]
    for group in sorted(replacements, key=match.start, reverse=True):
        start, end = (offset - match.start() for offset in match.span(group))
        text = text[:start] + replacements[group] + text[end:]
    return text


def _get_character_class(character: str) -> list[str]:
    """Return the characters of the same Unicode category in the same block of 128 code points.

    A non-alphanumeric character is the only member of its class.
    """
    if not character.isalnum():
        return [character]
    block_start = ord(character) // 128 * 128
    block_chars = map(chr, range(block_start, block_start + 128))
    return [char for char in block_chars if category(char) == category(character)]


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _permute_digits(number: str, permutation: Permutation, tweak: str) -> str:
    return (
        f"{permutation.of_number(int(number), 10 ** len(number), tweak):0{len(number)}}"
    )


def _fill_layout(
    layout: str, characters: Iterable[str], placeholder_pattern: str = "[0-9]"
) -> str:
    characters = iter(characters)
    return re.sub(placeholder_pattern, lambda _: next(characters), layout)


def _luhn_check_digit(payload: str) -> str:
    products = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(product, 10)) for product in products) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def _compile_with_boundaries(pattern: str, separators: str = r"./-") -> re.Pattern:
    """Compile `pattern` so it cannot match inside a word or a number joined by `separators`."""
    return re.compile(
        rf"(?<!\w)(?<!\d[{separators}])(?:{pattern})(?!\w|[{separators}]\d)", re.ASCII
    )


_YEAR = r"(?P<year>(?:19|20)\d\d)"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_ORDINAL = "(?P<ordinal>st|nd|rd|th)?"
_ISO_DATE = r"\d{4}[-/]\d\d[-/]\d\d"
_DATE_PATTERNS = (
    re.compile(
        rf"(?<![\w.])(?:(?<!-)|(?<={_ISO_DATE}-)){_YEAR}([-/]){_MONTH}\2{_DAY}"
        rf"(?=T\d|-{_ISO_DATE}|(?!\w|[.-]\d))",
        re.ASCII,
    ),
    _compile_with_boundaries(rf"{_DAY}\.{_MONTH}\.{_YEAR}", "."),
    _compile_with_boundaries(rf"{_MONTH}/{_DAY}/{_YEAR}", "/"),
    _compile_with_boundaries(rf"{_DAY}/{_MONTH}/{_YEAR}", "/"),
    _compile_with_boundaries(rf"{_DAY}-{_MONTH}-{_YEAR}", "-"),
    _compile_with_boundaries(rf"{_MONTH}-{_DAY}-{_YEAR}", "-"),
    _compile_with_boundaries(
        rf"(?P<month>{_MONTH_NAME_PATTERN}) {_DAY}{_ORDINAL},? {_YEAR}"
    ),
    _compile_with_boundaries(
        rf"{_DAY}{_ORDINAL}(?: of)? (?P<month>{_MONTH_NAME_PATTERN}),? {_YEAR}"
    ),
)
_EMAIL_PATTERN = re.compile(
    r"(?<!\w)(?P<local>\w[\w.%+-]{0,63})@(?P<domain>(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})"
)
_IBAN_PATTERN = r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)"
_CARD_PATTERN = r"\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{4,5}"
_NORTH_AMERICAN_PHONE_PATTERN = _compile_with_boundaries(
    r"(?:\+1[ .-]?|1[ .-]|(?=\(|\d{3}[ .-]\d{3}[ .-]))"
    r"(?:\((?=\d{3}\)))?([2-9]\d\d)\)?[ .-]?([2-9]\d\d)[ .-]?(\d{4})"
)
_INTERNATIONAL_PHONE_PATTERN = r"\+[1-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d"

# When two valid matches overlap, the format listed first takes precedence.
PII_FORMATS = (
    PiiFormat("email", _EMAIL_PATTERN, _replace_email),
    PiiFormat("iban", _compile_with_boundaries(_IBAN_PATTERN), _replace_iban),
    PiiFormat("phone", _NORTH_AMERICAN_PHONE_PATTERN, _replace_north_american_phone),
    PiiFormat(
        "card",
        _compile_with_boundaries(rf"(?<!\+)(?:{_CARD_PATTERN})", ".-"),
        _replace_card,
    ),
    PiiFormat("ssn", _compile_with_boundaries(r"(\d{3})-(\d\d)-(\d{4})"), _replace_ssn),
    PiiFormat(
        "ipv4",
        _compile_with_boundaries(r"\.".join([r"(\d{1,3})"] * 4), "."),
        _replace_ipv4,
    ),
    *(PiiFormat("date", pattern, _replace_date) for pattern in _DATE_PATTERNS),
    PiiFormat(
        "phone",
        _compile_with_boundaries(_INTERNATIONAL_PHONE_PATTERN),
        _replace_international_phone,
    ),
)
PII_KINDS = frozenset(fmt.kind for fmt in PII_FORMATS)
