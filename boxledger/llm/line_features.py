"""Extract language-independent numeric features from lines of text."""

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from boxledger.llm.arrays import concat_ranges

FEATURES = (
    "bias",
    "log_words",
    "log_word_length",
    "capitals",
    "digits",
    "stops",
    "pauses",
    "symbols",
    "short_words",
    "stuttered_words",
    "repeated_words",
    "repeated_word_pairs",
    "repeats_a_line",
)

_LETTER, _CAPITAL, _DIGIT, _SPACE, _STOP, _PAUSE, _SYMBOL = range(7)
_SHORT_WORD_BYTES = 3
# Long texts naturally repeat words, so repeats are counted within segments of this many words. The
# word count feature has the same cap, so text scores similarly with or without line breaks.
_SEGMENT_WORDS = 64


class LineFeatures(NamedTuple):
    """Per-line ``features`` and ``lengths``, with ``offsets`` delimiting each text's lines."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


@cache
def _character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    The last entry covers all code points beyond the Basic Multilingual Plane, mostly emoji.
    """
    by_category = {"L": _LETTER, "M": _LETTER, "N": _DIGIT, "Z": _SPACE}
    categories = [
        unicodedata.category(chr(code_point)) for code_point in range(0x10000)
    ]
    table = np.array(
        [by_category.get(name[0], _SYMBOL) for name in categories], np.uint8
    )
    table[np.array(categories) == "Lu"] = _CAPITAL
    for characters, kind in (
        ("\t\r", _SPACE),
        (".?。？", _STOP),
        (",;:'\"()-’“”«»、，", _PAUSE),
    ):
        table[[ord(character) for character in characters]] = kind
    return table


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split texts into trimmed lines and compute their features. An empty text is one line."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.utf8_trim_whitespace(line_lists.flatten())
    offsets = line_lists.offsets.to_numpy()
    lengths = pc.utf8_length(lines).to_numpy()
    line_ids = np.arange(len(lines))

    code_points = np.frombuffer(
        "".join(lines.to_pylist()).encode("utf-32-le"), np.uint32
    )
    bins = np.repeat(line_ids * 8, lengths) + _character_classes().take(
        code_points, mode="clip"
    )
    counts = np.bincount(bins, minlength=8 * len(lines)).reshape(-1, 8)
    # The square root gives the first few unusual characters more weight than additional ones.
    sqrt_ratios = np.sqrt(counts / np.maximum(lengths, 1)[:, None])

    word_lists = pc.ascii_split_whitespace(lines)
    n_words = np.diff(word_lists.offsets.to_numpy())
    word_to_line = np.repeat(line_ids, n_words)
    word_ids = (
        word_lists.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    prev_word_ids = np.roll(word_ids, 1)
    prev_word_ids[word_lists.offsets.to_numpy()[:-1]] = -1
    bigram_ids = (
        pa.array(prev_word_ids << 32 | word_ids).dictionary_encode().indices.to_numpy()
    )
    position_in_line = concat_ranges(np.zeros_like(n_words), n_words)
    segment_starts = np.arange(len(word_ids)) - position_in_line % _SEGMENT_WORDS

    def compute_word_ratio(matched_line_ids: np.ndarray) -> np.ndarray:
        return np.bincount(matched_line_ids, minlength=len(lines)) / n_words

    def compute_repeat_ratio(ngram_ids: np.ndarray) -> np.ndarray:
        keys = np.sort(segment_starts << 32 | ngram_ids)
        return compute_word_ratio(word_to_line[keys[1:][keys[1:] == keys[:-1]] >> 32])

    line_to_text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    line_keys = line_to_text << 32 | lines.dictionary_encode().indices.to_numpy()
    _, inverse, occurrences = np.unique(
        line_keys, return_inverse=True, return_counts=True
    )
    is_short = pc.binary_length(word_lists.flatten()).to_numpy() <= _SHORT_WORD_BYTES
    columns = {
        "bias": np.ones(len(lines)),
        "log_words": np.log(np.minimum(n_words, _SEGMENT_WORDS)) / 4,
        "log_word_length": np.log1p(np.minimum(lengths / n_words, 30)) - 2,
        "capitals": sqrt_ratios[:, _CAPITAL],
        "digits": sqrt_ratios[:, _DIGIT],
        "stops": sqrt_ratios[:, _STOP],
        "pauses": sqrt_ratios[:, _PAUSE],
        "symbols": sqrt_ratios[:, _SYMBOL],
        "short_words": compute_word_ratio(word_to_line[is_short]),
        "stuttered_words": compute_word_ratio(word_to_line[word_ids == prev_word_ids]),
        "repeated_words": compute_repeat_ratio(word_ids),
        "repeated_word_pairs": compute_repeat_ratio(bigram_ids),
        "repeats_a_line": (lengths > 0) & (occurrences[inverse] > 1),
    }
    features = np.stack([columns[name] for name in FEATURES], axis=1, dtype=np.float32)
    return LineFeatures(features, lengths, offsets.astype(np.int64))
