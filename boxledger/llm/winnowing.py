"""Document fingerprinting by winnowing, using Spark built-in functions.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting"
(2003). Each k-gram of tokens is hashed, and the minimum of every ``window`` consecutive hashes is
selected with its position, taking the rightmost on ties. Two texts that share ``k + window - 1``
consecutive tokens are guaranteed to share a selected hash, and matches shorter than ``k`` tokens
are never reported.

The rolling hash is a cyclic polynomial: each hash is derived from the previous one by rotating it,
removing the outgoing token and adding the incoming one. Hashes are ordered by their top 32 bits.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from string import punctuation, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_union,
    bitwise_not,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from boxledger.llm.expressions import let, scan
from boxledger.operators.joins import join_aggregate

# Token patterns. WORDS treats each Chinese or Japanese character as a separate token.
# Java matches explicit character lists much faster than named character classes.
WORDS = rf"[^{re.escape(whitespace + punctuation)}\u2000-\u9fff]+|[\u2c00-\u2dff\u3040-\u9fff]"
CHARACTERS = r"[\p{L}\p{N}]"

_POSITION_BITS = 32
_LAST_POSITION = (1 << _POSITION_BITS) - 1
# Spark copies the accumulated hashes at each fold step, so restart the rolling hash this often.
_HASHES_PER_ROLL = 12


@dataclass(frozen=True)
class Winnowing:
    """Fingerprint settings. Case and characters between tokens are ignored.

    A short text has so few selected hashes that one edit can change them all. If ``finer`` settings
    are given, texts of at most twice the guarantee threshold also include the finer hashes.
    """

    k: int = 5
    window: int = 8
    tokens: str = WORDS
    finer: "Winnowing | None" = None

    def __post_init__(self):
        if not (0 < self.k < 64 and self.window > 0):
            raise ValueError(f"unsupported k or window: {self.k}, {self.window}")

    @property
    def guarantee(self) -> int:
        """The minimum number of consecutive shared tokens that guarantees a match."""
        return self.k + self.window - 1

    def fingerprint(self, text: Column | str) -> Column:
        """Return an array of selected ``hash`` and zero-based token ``position``, in text order.

        The array is empty if the text is null or has no tokens. Fewer than ``k`` tokens form one
        k-gram, and fewer than ``window`` hashes form one window. Runtime is linear in text length.
        Finer hashes come last and are distinguished by positions that count down from -1.
        """

        def mark_as_finer(entry: Column) -> Column:
            return entry.withField("position", bitwise_not(entry["position"]))

        def winnow(token_hashes: Column) -> Column:
            selected = let(self._roll(token_hashes), self._select)
            if self.finer is None:
                return selected
            short_text = when(size(token_hashes) <= 2 * self.guarantee, non_null_text)
            return concat(
                selected, transform(self.finer.fingerprint(short_text), mark_as_finer)
            )

        non_null_text = coalesce(text, lit(""))
        tokens = regexp_extract_all(lower(non_null_text), lit(self.tokens), 0)
        return let(transform(tokens, lambda token: xxhash64(token)), winnow)

    def _roll(self, tokens: Column) -> Column:
        """Compute the rolling hash of every k-gram."""
        n_grams = greatest(size(tokens) - self.k + 1, least(size(tokens), lit(1)))

        def compute_delta(outgoing: Column, incoming: Column) -> Column:
            return _rotate(outgoing, self.k).bitwiseXOR(incoming)

        def hash_chunk(start: Column, deltas: Column) -> Column:
            def add_token(acc: Column, i: Column) -> Column:
                return coalesce(_update_rolling_hash(acc, get(tokens, i)), acc)

            gram_indices = sequence(start, start + self.k - 1)
            first_hash = aggregate(gram_indices, lit(0).cast("long"), add_token)
            delta_indices = sequence(start, start + _HASHES_PER_ROLL - 2)
            return scan(
                delta_indices,
                first_hash,
                lambda acc, i: _update_rolling_hash(acc, get(deltas, i)),
            )

        def hash_all_chunks(deltas: Column) -> Column:
            starts = sequence(lit(0), n_grams, lit(_HASHES_PER_ROLL))
            return flatten(transform(starts, lambda start: hash_chunk(start, deltas)))

        return F.slice(
            let(_zip_with_offset(tokens, self.k, compute_delta), hash_all_chunks),
            1,
            n_grams,
        )

    def _select(self, hashes: Column) -> Column:
        """Return the distinct sliding-window minima."""

        # The low bits hold the inverted position, so the minimum key is the rightmost on ties.
        def encode_key(value: Column, position: Column) -> Column:
            return value.bitwiseOR(_LAST_POSITION) - position

        def decode_key(min_key: Column) -> Column:
            position = bitwise_not(min_key).bitwiseAND(_LAST_POSITION).cast("int")
            return struct(hashes[position].alias("hash"), position.alias("position"))

        def widen_windows(minima: Column, offset: int) -> Column:
            return let(
                minima,
                lambda keys: _zip_with_offset(keys, offset, lambda a, b: least(a, b)),
            )

        minima, width = transform(hashes, encode_key), 1
        while width < self.window:
            offset = min(width, self.window - width)
            minima, width = widen_windows(minima, offset), width + offset
        n_windows = greatest(size(hashes) - self.window + 1, lit(1))
        return transform(array_distinct(F.slice(minima, 1, n_windows)), decode_key)


# Word k-grams for all texts, plus every alphanumeric character trigram for short texts.
WITH_SHORT_TEXTS = Winnowing(finer=Winnowing(k=3, window=1, tokens=CHARACTERS))


def _rotate(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))


def _update_rolling_hash(previous_hash: Column, delta: Column) -> Column:
    return _rotate(previous_hash, 1).bitwiseXOR(delta)


def _zip_with_offset(
    values: Column, offset: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each value with the one ``offset`` positions later, or with null past the end."""
    return zip_with(values, F.slice(values, offset + 1, size(values)), combine)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty.

    Finer hashes are included only if both fingerprints have them.
    """

    def has_finer(fingerprint: Column) -> Column:
        return try_element_at(fingerprint, lit(-1))["position"] < 0

    def get_comparable_hashes(fingerprint: Column, other: Column) -> Column:
        coarse = F.filter(fingerprint, lambda entry: entry["position"] >= 0)
        return when(has_finer(fingerprint) & ~has_finer(other), coarse).otherwise(
            fingerprint
        )["hash"]

    def compute_jaccard(pair: Column) -> Column:
        hashes = get_comparable_hashes(pair[0], pair[1]), get_comparable_hashes(
            pair[1], pair[0]
        )
        intersection_size = size(array_intersect(*hashes))
        union_size = size(array_union(*hashes))
        return coalesce(try_divide(intersection_size, union_size), lit(1.0))

    return let(array(left, right), compute_jaccard)


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated ``hash:position`` pairs with hexadecimal hashes."""

    def format_entry(entry: Column) -> Column:
        return concat_ws(":", F.hex(entry["hash"]), entry["position"])

    return concat_ws(",", transform(fingerprint, format_entry))


def with_fingerprints(
    documents: DataFrame, winnowing: Winnowing = Winnowing(), text: str = "text"
) -> DataFrame:
    """Add or overwrite the ``fingerprint`` column, keeping all rows including duplicates."""
    return documents.withColumn("fingerprint", winnowing.fingerprint(text))


def find_shared_passages(fingerprinted: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return shared passages as ``key``, ``position``, ``source`` and ``source_position``.

    The source of each hash is the smallest key that has it, so a passage shared by n documents
    yields n - 1 matches per hash rather than all pairs. Null keys and finer hashes are excluded.
    """
    with_key = fingerprinted.where(col(key).isNotNull())
    entries = with_key.select(col(key).alias("key"), inline("fingerprint")).where(
        "position >= 0"
    )
    sources = entries.groupBy("hash").agg(
        F.min(struct("key", "position")).alias("first")
    )
    matches = join_aggregate(entries, sources, "hash").where(
        col("key") != col("first.key")
    )
    return matches.select("key", "position", "first.*").toDF(
        key, "position", "source", "source_position"
    )
