"""Detect and mask personal data (PII) using built-in Spark functions, without a shuffle.

Regexes find candidate spans, checksums and range checks validate them, and context words adjust
their scores. Spark has no function that returns the positions of all matches, so these are computed
as a cumulative sum of the lengths of the matches and the gaps between them.
"""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    format_string,
    get,
    greatest,
    least,
    left,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    right,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from boxledger.llm.expressions import let, running
from boxledger.llm.recognizers import RECOGNIZERS, Recognizer

MIN_SCORE = 0.5

_CONTEXT_CHARS = 40
_CUE_GAIN, _DOUBT_LOSS = 0.35, 0.15
_SPANS_SCHEMA = (
    "array<struct<start: int, rank: int, end: int, kind: string, score: double>>"
)


def find_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the spans (``kind``, ``start``, ``end``, ``score``) scoring at least ``min_score``.

    Positions are zero-based code point offsets with an exclusive end. The array is sorted by start,
    then by ``rank``, the recognizer's index. Spans of one kind are leftmost matches and never
    overlap, but spans of different kinds may. Substrings of a match that fails validation are not
    retried. A null or empty text has no spans.
    """
    empty = array().cast(_SPANS_SCHEMA)

    def run_recognizers(content: Column) -> Column:
        span_arrays = []
        for trigger, group in groupby(
            enumerate(recognizers), lambda entry: entry[1].trigger
        ):
            spans = [
                coalesce(_validate_candidate_spans(content, *entry), empty)
                for entry in group
            ]
            span_arrays.append(
                when(content.rlike(trigger), concat(*spans)).otherwise(empty)
            )
        return concat(*span_arrays)

    spans = let(coalesce(text, lit("")), run_recognizers)
    return sort_array(F.filter(spans, lambda span: span["score"] >= min_score))


def _validate_candidate_spans(
    text: Column, rank: int, recognizer: Recognizer
) -> Column:
    """Return one recognizer's candidate spans, or null if none. Invalid spans get a null score."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_spans(ends: Column) -> Column:
            def build_span(match: Column, i: Column) -> Column:
                context_score = _score(recognizer, gaps[i], gaps[i + 1])
                score = when(recognizer.confirm(match), context_score)
                start = ends[i] - F.length(match)
                kind = lit(recognizer.kind)
                return struct(start, lit(rank), ends[i], kind, score)

            return transform(matches, build_span).cast(_SPANS_SCHEMA)

        lengths = transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return let(running(lengths, lambda acc, length: acc + length), build_spans)

    def locate_if_any(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, spans)

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), locate_if_any)


def _score(recognizer: Recognizer, before: Column, after: Column) -> Column:
    def adjust_score(context: Column) -> Column:
        def has_any(words: str) -> Column:
            return context.rlike(rf"(?iU)\b(?:{'|'.join(words.split())})\b").cast("int")

        delta = (
            has_any(recognizer.cues) * _CUE_GAIN
            - has_any(recognizer.doubts) * _DOUBT_LOSS
        )
        return F.round(least(recognizer.score + delta, lit(1.0)), 2)

    n_chars = lit(_CONTEXT_CHARS)
    return let(
        concat_ws(" ", right(before, n_chars), left(after, n_chars)), adjust_score
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``<KIND>``. Overlapping spans share one mask."""

    # UTF-32 allows constant-time indexing, whereas UTF-8 requires a scan from the start.
    def slice_text(utf32: Column, start: Column, end: Column) -> Column:
        byte_order_mark = lit(b"\x00\x00\xfe\xff")
        part = substring(utf32, start * 4 + 1, (end - start) * 4)
        return decode(concat(byte_order_mark, part), "UTF-32")

    def apply_masks(matches: Column, utf32: Column, max_ends: Column) -> Column:
        def mask_segment(span: Column, i: Column) -> Column:
            pos = coalesce(get(max_ends, i - 1), lit(0))
            mask = format_string("<%S>", span["kind"])
            return when(
                span["start"] >= pos,
                concat(slice_text(utf32, pos, span["start"]), mask),
            )

        suffix = slice_text(
            utf32, element_at(max_ends, -1), shiftright(F.length(utf32), 2)
        )
        return concat_ws("", transform(matches, mask_segment), suffix)

    def mask_if_any(matches: Column) -> Column:
        max_ends = running(matches["end"], lambda acc, end: greatest(acc, end))
        utf32 = encode(make_valid_utf8(text), "UTF-32")
        masked = let(
            utf32,
            lambda data: let(max_ends, lambda ends: apply_masks(matches, data, ends)),
        )
        return when(size(matches) > 0, masked).otherwise(text)

    return let(spans, mask_if_any)


def with_spans(
    documents: DataFrame, text: str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Add or replace the ``spans`` column for every row, including duplicates."""
    return documents.withColumn("spans", find_spans(text, min_score=min_score))


def mask_personal_data(
    documents: DataFrame, text: str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Mask PII in ``text``. Nulls, texts without PII and all other columns are unchanged."""
    return documents.withColumn(
        text, mask_spans(col(text), find_spans(text, min_score=min_score))
    )
