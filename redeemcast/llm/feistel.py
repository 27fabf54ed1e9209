"""A keyed permutation of the integers below an arbitrary bound.

Uses a balanced Feistel network with cycle walking to keep the output below the bound
(Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
"""

from __future__ import annotations

import hmac
from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import shake_256
from math import isqrt

_FEISTEL_ROUNDS = 10
_EXTRA_HASH_BYTES = 16


@dataclass(frozen=True)
class Permutation:
    """A keyed permutation per `tweak` and domain size. `step` is 1 to apply it and -1 to invert it."""

    key: bytes
    step: int = 1

    def of_number(self, number: int, domain_size: int, tweak: str) -> int:
        """Permute `number` by encrypting it, adding `step` and decrypting the result.

        The permutation has no fixed points unless `domain_size` is 1.
        """
        subkey = hmac.digest(self.key, f"{tweak}:{domain_size}".encode(), "sha256")
        ciphertext = _cycle_walk(number, domain_size, subkey, forwards=True)
        return _cycle_walk(
            (ciphertext + self.step) % domain_size, domain_size, subkey, forwards=False
        )

    def of_choices(
        self, values: Sequence, choices: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a sequence as one mixed-radix number, keeping each value within its `choices`."""
        number, domain_size = 0, 1
        for value, options in zip(values, choices, strict=True):
            number = number * len(options) + options.index(value)
            domain_size = domain_size * len(options)
        number = self.of_number(number, domain_size, tweak)
        permuted = []
        for options in reversed(choices):
            number, index = divmod(number, len(options))
            permuted.append(options[index])
        return permuted[::-1]


def _cycle_walk(number: int, domain_size: int, subkey: bytes, forwards: bool) -> int:
    modulus = isqrt(domain_size - 1) + 1

    def round_function(round_idx: int, half: int) -> int:
        stream = shake_256(subkey + f"{round_idx}:{half}".encode())
        return int.from_bytes(
            stream.digest(modulus.bit_length() // 8 + _EXTRA_HASH_BYTES), "big"
        )

    while True:
        left, right = divmod(number, modulus)
        if forwards:
            for round_idx in range(_FEISTEL_ROUNDS):
                left, right = right, (left + round_function(round_idx, right)) % modulus
        else:
            for round_idx in reversed(range(_FEISTEL_ROUNDS)):
                left, right = (right - round_function(round_idx, left)) % modulus, left
        number = left * modulus + right
        if number < domain_size:
            return number
