"""Token ids of whole texts, from the file of a ``tokenizers`` tokenizer."""

import json
import os
import re
from dataclasses import dataclass, field
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from boxledger.llm.arrays import lengths_to_offsets, concat_ranges, utf8_bytes

# Words repeat, so larger slices of text cost less for each byte.
TOKENIZING_BYTES = 4 << 20

# How byte-level BPE splits a text before it merges.
_PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SEPARATOR, _SEPARATOR_ID = "\uffff", 2**31
# On longer runs without a word border, the splitting pattern would exhaust tiktoken's stack.
_LONGEST_WORD_BYTES = 1 << 16


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's definition, which travels with the tasks, and the id that ends a document."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def from_file(cls, path: Path | str, end_id: int) -> "Vocabulary":
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    @property
    def id_type(self) -> str:
        """The narrowest little-endian NumPy type that holds every id."""
        greatest = max(
            self.end_id, *_load_tokenizer(self.definition).get_vocab().values()
        )
        return "<u2" if greatest < 2**16 else "<u4"

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """A ragged array of each text's ids, followed by ``end_id`` and no other added token."""
        shortcut = _get_word_encoder(self.definition)
        encode = (
            shortcut.encode
            if shortcut
            else partial(_encode_with_tokenizer, self.definition)
        )
        ids, offsets = encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


@lru_cache(maxsize=2)
def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_with_tokenizer(
    definition: str, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        _load_tokenizer(definition).encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    ]
    return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
        [len(row) for row in ids]
    )


@dataclass(frozen=True)
class _WordEncoder:
    """The same ids for byte-level BPE, several times faster: each distinct word is merged once."""

    definition: str
    encoding: tiktoken.Encoding
    reserved: tuple[str, ...]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = utf8_bytes(texts)
        borders = _find_word_boundaries(data, offsets)
        words = pa.LargeStringArray.from_buffers(
            len(borders) - 1, pa.py_buffer(borders), pa.py_buffer(data)
        ).dictionary_encode()
        ids, starts, lengths = self._encode_words(words.dictionary)
        used = words.indices.to_numpy()
        starts, lengths = starts[used], lengths[used]
        return (
            ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(borders, offsets)],
        )

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, with the start and the length of each word among them.

        The few words that spell a special token or are extremely long go to the tokenizer itself.
        """
        special = "|".join(map(re.escape, (_SEPARATOR, *self.reserved)))
        is_long = pc.greater(pc.binary_length(words), _LONGEST_WORD_BYTES)
        is_odd = pc.or_(is_long, pc.match_substring_regex(words, special))
        listed = pa.ListArray.from_arrays(
            [0, len(words)], pc.if_else(is_odd, "", words)
        )
        joined = pc.binary_join(listed, pa.scalar(_SEPARATOR, pa.large_string()))[
            0
        ].as_py()
        ids = self.encoding.encode_to_numpy(joined + _SEPARATOR, allowed_special="all")
        ends = np.flatnonzero(ids == _SEPARATOR_ID)
        lengths = np.diff(ends, prepend=-1) - 1
        starts = ends - lengths

        odd = np.flatnonzero(is_odd)
        odd_ids, odd_offsets = _encode_with_tokenizer(self.definition, words.take(odd))
        starts[odd], lengths[odd] = len(ids) + odd_offsets[:-1], np.diff(odd_offsets)
        return np.concatenate([ids, odd_ids]), starts, lengths


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts end, and the spaces that follow a visible character. No token crosses these."""
    spaces = np.flatnonzero(data[3:] == 0x20) + 3
    # White space beyond ASCII starts with the byte C2, E1, E2 or E3.
    wide = (data[spaces - 2] == 0xC2) | np.isin(data[spaces - 3], (0xE1, 0xE2, 0xE3))
    is_border = np.zeros(len(data) + 1, bool)
    is_border[spaces[(data[spaces - 1] > 0x20) & ~wide]] = True
    is_border[offsets] = True
    return np.flatnonzero(is_border)


@lru_cache(maxsize=2)
def _get_word_encoder(definition: str) -> _WordEncoder | None:
    """None unless the tokenizer is plain byte-level BPE with ids in the order of its merges."""
    parts = json.loads(definition)
    model = parts["model"]
    splitter = parts["pre_tokenizer"] or {}
    variants = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), splitter.get("type")) != ("BPE", "ByteLevel")
        or parts["normalizer"]
        or splitter["add_prefix_space"]
        or not splitter.get("use_regex", True)
        or any(model.get(variant) for variant in variants)
    ):
        return None
    reserved = tuple(token["content"] for token in parts["added_tokens"])
    merged = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    spans_words = any(
        " " in token["content"] or token["rstrip"] for token in parts["added_tokens"]
    )
    if merged != sorted(set(merged)) or spans_words:
        return None
    # The file spells printable bytes as themselves, and the others as letters from U+0100 on.
    unprintable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    to_byte = {0x100 + place: byte for place, byte in enumerate(unprintable)}
    ranks = {
        token.translate(to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if token not in reserved
    }
    special = {_SEPARATOR: _SEPARATOR_ID}
    encoding = tiktoken.Encoding(
        "words",
        pat_str=_PRE_TOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special,
    )
    return _WordEncoder(definition, encoding, reserved)
