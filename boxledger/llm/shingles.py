"""Word shingle sets and their MinHash signatures."""

from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from boxledger.llm.arrays import derive_keys, mix64, lengths_to_offsets

_SHINGLE_BATCH_SIZE = 1024
_WORD_FACTOR = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters for near-duplicate detection and candidate generation.

    Texts are near-duplicates if their sets of ``words``-word shingles have a Jaccard similarity of
    at least ``percent``. The false negative rate of candidate generation is at most ``miss_rate``
    for pairs exactly at the threshold, and much lower for more similar pairs.
    """

    words: int = 5
    percent: int = 80
    coordinates: int = 64
    miss_rate: float = 1e-5
    seed: int = 0

    @property
    def min_matches(self) -> int:
        """The minimum number of matching signature coordinates for a candidate pair."""
        n = self.coordinates
        threshold = self.percent / 100
        probabilities = (
            comb(n, k) * threshold**k * (1 - threshold) ** (n - k) for k in range(n)
        )
        return max(
            1,
            sum(miss_prob <= self.miss_rate for miss_prob in accumulate(probabilities)),
        )

    def confirms(self, n_shared: int, left_size: int, right_size: int) -> bool:
        return 100 * n_shared >= self.percent * (left_size + right_size - n_shared)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text.

        Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle
        size produces a single shingle of all its words, and a text with no words produces none.
        """
        hashes, offsets = _word_hashes(texts)
        shingles = _hash_ngrams(hashes, self.words)
        sets = []
        for start, end in pairwise(offsets.tolist()):
            if end - start >= self.words:
                sorted_hashes = np.sort(shingles[start : end - self.words + 1])
                sets.append(
                    sorted_hashes[
                        np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                    ]
                )
            else:
                sets.append(_hash_ngrams(hashes[start:end], max(1, end - start)))
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one signature row per shingle set.

        Each value is hashed with its coordinate, so it identifies the (coordinate, value) pair.
        """
        multipliers = derive_keys(self.seed, self.coordinates) | np.uint64(1)
        min_hashes = np.full(
            (len(sets), self.coordinates), np.iinfo(np.uint64).max, np.uint64
        )
        for row, shingles in zip(min_hashes, sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = (
                    multipliers[:, None] * shingles[start : start + _SHINGLE_BATCH_SIZE]
                )
                np.minimum(row, permuted.min(axis=1), out=row)
        return mix64(min_hashes ^ multipliers).view(np.int64)


def set_digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().dictionary_encode()
    unique_words = words.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    # Drop the empty strings produced by leading or trailing whitespace.
    word_ids = words.indices.to_numpy()
    is_word = (pc.binary_length(words.dictionary).to_numpy() > 0)[word_ids]
    return (
        hashes[word_ids[is_word]],
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def _hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    n_ngrams = max(0, len(hashes) - ngram_size + 1)
    ngram_hashes = np.zeros(n_ngrams, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes = ngram_hashes * _WORD_FACTOR + hashes[offset : offset + n_ngrams]
    return mix64(ngram_hashes)
