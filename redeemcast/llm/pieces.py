"""Pre-tokenization: split text into the pre-tokens, such as words, that bound BPE merges."""

from __future__ import annotations

import re

import regex

# Split pattern used by the ByteLevel pre-tokenizer.
_PRETOKEN_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Letters and numbers assigned after Unicode 16, the version used by `tokenizers` 0.23.
_NEWER_UNICODE_RANGES = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd"
    "\ua7e2\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1"
    "\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8"
    "\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    "\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    "\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f"
    "\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
# Fast path: one range check rejects lower code points before the individual ranges are tested.
_NEWER_UNICODE_PATTERN = re.compile(
    f"[{_NEWER_UNICODE_RANGES[0]}-{_NEWER_UNICODE_RANGES[-1]}](?<=[{_NEWER_UNICODE_RANGES}])"
)


def pretokenize(text: str) -> list[str]:
    """Split text as `tokenizers` does, treating letters newer than its Unicode data as symbols."""
    if text.isascii() or not _NEWER_UNICODE_PATTERN.search(text):
        return _PRETOKEN_PATTERN.findall(text, concurrent=False)
    return [
        text[slice(*match.span())]
        for match in _PRETOKEN_PATTERN.finditer(_NEWER_UNICODE_PATTERN.sub("?", text))
    ]
