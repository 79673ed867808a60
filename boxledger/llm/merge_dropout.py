"""SentencePiece BPE encoding with seeded merge dropout, and the corresponding decoder.

As in SentencePiece, candidate merges are popped from a priority queue by score, leftmost first.
Each is skipped with the dropout probability (Provilkov et al., "BPE-Dropout", 2020), which exposes
a model to many segmentations of the same words. The random draw is a hash of the seed, row key,
position and piece, so task retries produce the same ids while a different seed changes them.

No piece can span two characters that are never adjacent in the vocabulary. Texts are split at these
boundaries into short runs, each with its own queue, and every vectorized step processes the next
candidate of all runs.
"""

import heapq
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from boxledger.llm.arrays import from_lists, mix64, lengths_to_offsets, to_lists
from boxledger.llm.workers import ship_package, make_text_udf

_SPACE_MARK = "\u2581"
_PROBE_TEXT = "  The internationalisation\tof ﬁne Ａ\n"
_POSITION_BITS = 32
_NO_MERGE = np.iinfo(np.int64).max
# Longer runs use a heap, since their many iterations would stall the vectorized loop.
_MAX_VECTORIZED_RUN_LENGTH = 48
_SLICE_BYTES = 256 << 10
# Merge queues use far more memory than the text, so longer texts are encoded in segments.
_SEGMENT_CHARACTERS = 512 << 10


def encode_with_dropout(
    documents: DataFrame,
    model_file: Path | str,
    dropout: float = 0.1,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add the token ``ids`` of each full text and a ``lossless`` flag for an exact round trip.

    With a dropout of 0 the ids match SentencePiece's, except that U+2581 is encoded as bytes, since
    it would otherwise decode to a space. A null or empty text has no ids. Rows with the same text
    and key, including null keys, get the same ids. Existing columns with the output names are
    replaced.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a probability")
    proto = Path(model_file).read_bytes()
    load_pieces(proto)

    def encode_batch(texts: pa.Array, row_keys: pa.Array) -> pa.Array:
        vocab = load_pieces(proto)
        ids, offsets = vocab.encode(texts.to_pylist(), row_keys.to_numpy(), dropout)
        lossless = pc.equal(vocab.decode(ids, offsets), texts.cast(pa.binary()))
        return pa.StructArray.from_arrays(
            [to_lists(ids, offsets), lossless], ["ids", "lossless"]
        )

    result_schema = "struct<ids: array<int>, lossless: boolean>"
    encode_udf = make_text_udf(
        documents.sparkSession, encode_batch, result_schema, _SLICE_BYTES
    )
    encoded_df = documents.withColumn("ids", encode_udf(text, xxhash64(lit(seed), key)))
    return encoded_df.withColumns(
        {"ids": col("ids.ids"), "lossless": col("ids.lossless")}
    )


def decode_ids(df: DataFrame, model_file: Path | str, ids: str = "ids") -> DataFrame:
    """Decode token ids into a ``text`` column, replacing any existing column of that name.

    A null or empty array decodes to an empty string, and control ids produce no output. Null or
    unknown ids and invalid UTF-8 bytes become U+FFFD.
    """
    proto = Path(model_file).read_bytes()

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        vocab = load_pieces(proto)
        values, offsets = from_lists(id_lists)
        valid_ids = np.where(
            (values >= 0) & (values < vocab.size), values, vocab.unknown
        )
        decoded = vocab.decode(valid_ids.astype(np.int32), offsets).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in decoded], pa.string()
        )

    ship_package(df.sparkSession)
    return df.withColumn("text", arrow_udf(decode_batch, "string")(ids))


class BpeVocabulary:
    """The vocabulary of a BPE model as lookup tables."""

    def __init__(self, model: SentencePieceProcessor):
        self.size = model.get_piece_size()
        self.unknown = model.unk_id()
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            n for n in range(self.size) if not any(check(n) for check in special_checks)
        ]
        piece_to_id = {
            model.id_to_piece(n).replace(_SPACE_MARK, " "): n for n in normal_ids
        }

        id_to_bytes = {n: piece.encode() for piece, n in piece_to_id.items()}
        id_to_bytes |= {
            n: bytes([byte]) for byte, n in enumerate(self._byte_ids.tolist())
        }
        id_to_bytes[self.unknown] = "\ufffd".encode()
        self._spellings = pa.array(
            [id_to_bytes.get(n, b"") for n in range(self.size)], pa.binary()
        )
        self._character_ids = np.full(0x110000, self.unknown, np.int32)

        # Map every pair that is adjacent within some piece to its merged piece, if there is one.
        self._merges: dict[int, int] = {}
        for piece, n in piece_to_id.items():
            if len(piece) == 1:
                self._character_ids[ord(piece)] = n
            splits = [(piece[:i], piece[i:]) for i in range(1, len(piece))]
            for left, right in (*pairwise(piece), *splits):
                if left in piece_to_id and right in piece_to_id:
                    merged = piece_to_id.get(left + right, self.unknown)
                    self._merges[piece_to_id[left] * self.size + piece_to_id[right]] = (
                        merged
                    )
        self._pairs = pd.Index(list(self._merges), np.int64)
        self._merged = np.array([*self._merges.values(), self.unknown], np.int32)

        scores = np.array([model.get_score(n) for n in range(self.size)])
        self._urgency = np.unique(-scores, return_inverse=True)[1] << _POSITION_BITS
        self._urgency[self.unknown] = _NO_MERGE

    def encode(
        self,
        texts: list[str],
        row_keys: np.ndarray,
        dropout: float,
        segment_size: int = _SEGMENT_CHARACTERS,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as a ragged array of ids. The result is independent of ``segment_size``."""
        prefixed = [text and f" {text}" for text in texts]
        joined = "".join(prefixed)
        offsets = lengths_to_offsets([len(text) for text in prefixed])
        segments = []
        output_offsets = np.zeros_like(offsets)
        for start, end in pairwise(self._cuts(joined, segment_size)):
            shifts = row_keys.astype(np.uint64) + (start - offsets[:-1]).astype(
                np.uint64
            )
            rel_offsets = np.clip(offsets, start, end) - start
            ids, id_offsets = self._encode_stretch(
                joined[start:end], rel_offsets, shifts, dropout
            )
            segments.append(ids)
            output_offsets += id_offsets
        return np.concatenate(segments), output_offsets

    def _cuts(self, text: str, segment_size: int) -> list[int]:
        """Return both ends and split points no piece can span, at least ``segment_size`` apart."""
        boundaries, pos = [0], segment_size
        while pos < len(text):
            left, right = self._character_ids[
                [ord(text[pos - 1]), ord(text[pos])]
            ].tolist()
            if left * self.size + right in self._merges:
                pos += 1
            else:
                boundaries.append(pos)
                pos += segment_size
        return [*boundaries, len(text)]

    def _encode_stretch(
        self, text: str, offsets: np.ndarray, shifts: np.ndarray, dropout: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode one segment. Per-row ``shifts`` are added to positions to seed the dropout."""
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        draws = np.repeat(shifts, np.diff(offsets)) + np.arange(
            len(codes), dtype=np.uint64
        )
        keep_merge = partial(survives, draws, dropout)
        symbols = self._merge(self._character_ids[codes], offsets, keep_merge)

        # Out-of-vocabulary (OOV) characters fall back to their UTF-8 bytes.
        positions = np.flatnonzero(symbols >= 0)
        symbols = symbols[positions]
        oov = np.flatnonzero(symbols == self.unknown)
        widths = np.ones(len(symbols), np.int64)
        widths[oov] += np.searchsorted(
            [0x80, 0x800, 0x10000], codes[positions[oov]], "right"
        )
        ids = np.repeat(symbols, widths)
        oov_bytes = codes[positions[oov]].tobytes().decode("utf-32-le").encode()
        ids[ids == self.unknown] = self._byte_ids[np.frombuffer(oov_bytes, np.uint8)]
        return ids, lengths_to_offsets(widths)[np.searchsorted(positions, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row to bytes, stripping the leading space added during encoding."""
        joined = pc.binary_join(to_lists(self._spellings.take(ids), offsets), b"")
        return pc.if_else(
            pc.starts_with(joined, " "), pc.binary_slice(joined, 1, 2**31), joined
        )

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left.astype(np.int64) * self.size + right)

    def _merge(
        self, char_ids: np.ndarray, offsets: np.ndarray, keep_merge
    ) -> np.ndarray:
        """Process all merges and return the piece id starting at each position, or -1 if none."""
        size = len(char_ids)
        symbols = np.append(char_ids, np.int32(self.unknown))
        pair_indices = np.append(self._find(symbols[:-1], symbols[1:]), -1)
        pair_indices[offsets[1:] - 1] = -1
        ends = np.flatnonzero(pair_indices[:-1] < 0) + 1
        lengths = np.diff(ends, prepend=0)
        runs = np.stack([ends - lengths, ends], axis=1)
        for start, end in runs[lengths > _MAX_VECTORIZED_RUN_LENGTH].tolist():
            symbols[start:end] = self._merge_long_run(
                symbols[start:end].tolist(), start, keep_merge
            )

        # Both ends of each run point to a sentinel in the last position, which never merges.
        positions = np.arange(size + 1)
        prev_pos, next_pos = positions - 1, positions + 1
        prev_pos[runs[:, 0]] = next_pos[ends - 1] = size
        candidates = self._merged[pair_indices]
        queue = self._urgency[candidates] | positions
        runs = runs[(lengths > 1) & (lengths <= _MAX_VECTORIZED_RUN_LENGTH)]
        while len(runs):
            best = np.minimum.reduceat(queue, runs.ravel())[::2]
            runs = runs[best != _NO_MERGE]
            pos = best[best != _NO_MERGE] & (1 << _POSITION_BITS) - 1
            queue[pos] = _NO_MERGE
            pos = pos[keep_merge(pos, candidates[pos])]

            removed = next_pos[pos]
            left = prev_pos[pos]
            right = next_pos[removed]
            merged = candidates[pos]
            symbols[pos], symbols[removed], queue[removed] = merged, -1, _NO_MERGE
            next_pos[pos], prev_pos[right] = right, pos
            for starts, pair in (
                (left, (symbols[left], merged)),
                (pos, (merged, symbols[right])),
            ):
                candidates[starts] = new_candidates = self._merged[self._find(*pair)]
                queue[starts] = self._urgency[new_candidates] | starts
        return symbols[:-1]

    def _merge_long_run(self, symbols: list[int], start: int, keep_merge) -> list[int]:
        size, heap = len(symbols), []
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def push_candidate(left: int, right: int) -> None:
            if left >= 0 and right < size:
                pair = symbols[left], symbols[right]
                piece = self._merges.get(pair[0] * self.size + pair[1], self.unknown)
                if piece != self.unknown:
                    heapq.heappush(
                        heap, (int(self._urgency[piece]), left, right, pair, piece)
                    )

        for pos in range(size):
            push_candidate(pos, pos + 1)
        while heap:
            _, left, right, pair, piece = heapq.heappop(heap)
            is_current = pair == (symbols[left], symbols[right])
            if (
                is_current
                and keep_merge(np.array([start + left]), np.array([piece]))[0]
            ):
                symbols[left], symbols[right] = piece, -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left], left)
                push_candidate(left, next_pos[left])
        return symbols


def survives(
    draws: np.ndarray, dropout: float, at: np.ndarray, pieces: np.ndarray
) -> np.ndarray:
    """Return a mask of the merges kept after dropout. ``draws`` are row keys plus positions."""
    hashed = mix64(draws[at] + (pieces.astype(np.uint64) << np.uint64(_POSITION_BITS)))
    return hashed >> np.uint64(32) >= round(dropout * 2**32)


@lru_cache(maxsize=2)
def load_pieces(proto: bytes) -> BpeVocabulary:
    """Load a serialized model, which must be BPE with byte fallback and no normalization."""
    model = SentencePieceProcessor(model_proto=proto)
    vocab = BpeVocabulary(model)
    expected = model.encode(_PROBE_TEXT)
    ids, _ = vocab.encode([_PROBE_TEXT], np.zeros(1, np.int64), dropout=0)
    if ids.tolist() != expected or model.decode(expected) != _PROBE_TEXT:
        raise ValueError(
            "the model must be BPE with byte fallback, and must not normalize text"
        )
    return vocab
