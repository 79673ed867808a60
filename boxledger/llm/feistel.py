"""A keyed permutation of the integers 0 to ``size`` - 1, computed without a lookup table.

A Feistel network permutes integers of an even bit width. Out-of-range results are re-encrypted
until they fall in range (cycle-walking; Black and Rogaway, "Ciphers with Arbitrary Finite Domains",
2002). The network's domain is at most four times ``size``, so few iterations are needed.
"""

from collections.abc import Callable

import numpy as np

from boxledger.llm.arrays import derive_keys, mix64

_ROUNDS = 8


class FeistelPermutation:
    def __init__(self, size: int, seed: int):
        self.size = size
        self._half_bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
        self._mask = (np.uint64(1) << self._half_bits) - np.uint64(1)
        self._keys = derive_keys(seed, _ROUNDS)

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._encipher)

    def inverse(self, slots: np.ndarray) -> np.ndarray:
        return self._walk(slots, self._decipher)

    def _walk(self, values: np.ndarray, cipher: Callable) -> np.ndarray:
        if ((values < 0) | (values >= self.size)).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} are permuted")
        results = cipher(values.astype(np.uint64))
        while (out_of_range := results >= self.size).any():
            results[out_of_range] = cipher(results[out_of_range])
        return results.astype(np.int64)

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._mask
        for key in self._keys:
            left, right = right, left ^ (mix64(right ^ key) & self._mask)
        return (left << self._half_bits) | right

    def _decipher(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._mask
        for key in self._keys[::-1]:
            left, right = right ^ (mix64(left ^ key) & self._mask), left
        return (left << self._half_bits) | right
