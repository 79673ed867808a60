"""Pack documents into training sequences, splitting only those that exceed the capacity.

Spark builds a histogram of chunk lengths, ``packing_plan`` uses it to decide which lengths go
together, and each chunk is assigned a slot in that plan by its rank among chunks of equal length.
The whole corpus is packed as one problem, so no sequence is wasted at a partition boundary.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    raise_error,
    row_number,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from boxledger.llm.arrays import lengths_to_offsets, to_lists
from boxledger.llm.packing_plan import plan_sequences
from boxledger.llm.tokens import TOKENIZING_BYTES, Vocabulary
from boxledger.llm.workers import get_shuffle_partitions, make_text_udf
from boxledger.sources.folders import store

_CHUNKS_SCHEMA = "array<struct<piece: int, start: long, length: long, ids: binary>>"
_PLACEMENT_SCHEMA = (
    "length long, first_rank long, end_rank long, first_sequence long, per_sequence long,"
    " first_offset long, by_dominance boolean"
)
_BUCKETS_PER_TASK = 8


def tokenize_and_chunk(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each row into chunks with ``key``, ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` are little-endian uint32 values. Each document ends with the vocabulary's end token, so
    a null or empty text yields one chunk of length 1. Documents longer than ``capacity`` are split
    into full-size chunks, except that the first may be shorter. Rows with null or duplicate keys
    are chunked like any other, and all other columns are dropped.
    """
    chunk_fn = partial(_chunk_texts, vocabulary, capacity)
    chunk_udf = make_text_udf(
        documents.sparkSession, chunk_fn, _CHUNKS_SCHEMA, TOKENIZING_BYTES
    )
    return documents.select(key, inline(chunk_udf(text)))


def _chunk_texts(vocabulary: Vocabulary, capacity: int, texts: pa.Array) -> pa.Array:
    ids, offsets = vocabulary.encode(texts)
    doc_lengths = np.diff(offsets)
    n_chunks = -(-doc_lengths // capacity)
    doc_starts = lengths_to_offsets(n_chunks)
    lengths = np.full(doc_starts[-1], capacity)
    lengths[doc_starts[:-1]] = doc_lengths - (n_chunks - 1) * capacity
    chunk_offsets = lengths_to_offsets(lengths)
    buffers = [
        None,
        pa.py_buffer(chunk_offsets * 4),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    fields = {
        "piece": (
            np.arange(doc_starts[-1]) - np.repeat(doc_starts[:-1], n_chunks)
        ).astype(np.int32),
        "start": chunk_offsets[:-1] - np.repeat(offsets[:-1], n_chunks),
        "length": lengths,
        "ids": pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
            pa.binary()
        ),
    }
    return to_lists(pa.record_batch(fields).to_struct_array(), doc_starts)


def pack_chunks(chunks: DataFrame, capacity: int, order_by: Sequence[str]) -> DataFrame:
    """Add ``sequence_id``, ``offset`` and ``by_dominance`` to rows that have a ``length``.

    Sequences are numbered from 0 and filled without gaps. ``by_dominance`` is true for sequences
    from dominance reduction and false for best fit. The ``order_by`` columns break ties between
    chunks of equal length, so the result does not depend on partitioning; rows that still tie,
    including on nulls, each get their own slot. Existing columns with the output names are
    replaced, and empty input gives empty output. A length that is null or outside 1 to ``capacity``
    raises an error.
    """
    length = col("length").cast("long")
    length_error = raise_error(
        lit(f"the length of a piece must be between 1 and {capacity}")
    )
    valid_length = when(length.between(1, capacity), length).otherwise(length_error)
    stored = store(
        chunks.select(struct("*").alias("row"), valid_length.alias("length"))
    )

    # The driver collects at most ``capacity`` counts, and the plan has a few patterns for each.
    histogram = dict(stored.groupBy("length").count().collect())
    plan = chunks.sparkSession.createDataFrame(
        list(_generate_placements(histogram, capacity)), _PLACEMENT_SCHEMA
    )

    ranked = _rank_within_length(
        stored, histogram, [col("row")[name] for name in order_by]
    )
    in_range = (col("rank") >= col("first_rank")) & (col("rank") < col("end_rank"))
    assigned = ranked.join(broadcast(plan), "length").where(in_range)
    new_cols = {
        "sequence_id": expr("first_sequence + (rank - first_rank) div per_sequence"),
        "offset": expr("first_offset + (rank - first_rank) % per_sequence * length"),
        "by_dominance": col("by_dominance"),
    }
    input_cols = [
        col("row")[name].alias(name) for name in chunks.drop(*new_cols).columns
    ]
    return assigned.select(
        *input_cols, *(value.alias(name) for name, value in new_cols.items())
    )


def _generate_placements(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple]:
    """Yield the range of chunk ranks assigned to each run of each pattern."""
    next_rank, sequence_id = Counter(), 0
    for by_dominance, patterns in zip(
        (True, False), plan_sequences(histogram, capacity)
    ):
        for runs, count in patterns:
            offset = 0
            for length, n_chunks in runs:
                first = next_rank[length]
                next_rank[length] += n_chunks * count
                yield length, first, next_rank[
                    length
                ], sequence_id, n_chunks, offset, by_dominance
                offset += n_chunks * length
            sequence_id += count


def _rank_within_length(
    chunks: DataFrame, histogram: Mapping[int, int], order_by: list
) -> DataFrame:
    """Assign a zero-based ``rank`` to the chunks of each length.

    Lengths can be heavily skewed, so each is split into buckets in proportion to its row count.
    This gives a few buckets per task, plus at most one extra per length.
    """
    n_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(chunks.sparkSession)
    total = sum(histogram.values())
    allocations = [
        (length, -(-n_buckets * count // total)) for length, count in histogram.items()
    ]
    buckets_per_length = chunks.sparkSession.createDataFrame(
        allocations, "length long, lanes long"
    )
    # Buckets are hash ranges, so ranks do not depend on the number of buckets.
    hashed = chunks.withColumn("hash", shiftrightunsigned(xxhash64(*order_by), 32))
    bucket = shiftright(col("hash") * col("lanes"), 32)
    bucketed = hashed.join(broadcast(buckets_per_length), "length").withColumn(
        "lane", bucket
    )

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    counts = bucketed.groupBy("length", "lane").count()
    offsets = broadcast(counts.withColumn("before", running_total - col("count")))
    row_num = row_number().over(
        Window.partitionBy("length", "lane").orderBy("hash", *order_by)
    )
    return bucketed.join(offsets, ["length", "lane"]).withColumn(
        "rank", col("before") + row_num - 1
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into each sequence's ``ids``, with chunk offsets in ``starts``."""
    chunks = sort_array(collect_list(struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(chunks.alias("pieces"))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("pieces.offset").alias("starts")
    )
