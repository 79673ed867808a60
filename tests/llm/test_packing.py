import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from boxledger.llm.jobs import packed_documents, read_corpus_table
from boxledger.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from boxledger.llm.packing_plan import Pattern, best_fit_decreasing, reduce_by_dominance
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_documents_with_ids, prose

_LENGTHS = st.lists(st.integers(1, 30), max_size=11)


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    states = {()}
    for length in lengths:
        states = {
            tuple(sorted((*bins[:i], load + length, *bins[i + 1 :])))
            for bins in states
            for i, load in enumerate((*bins, 0))
            if load + length <= capacity
        }
    return min(map(len, states))


def expand_patterns(patterns: list[Pattern]) -> list[list[int]]:
    return [
        list(Counter(dict(runs)).elements())
        for runs, count in patterns
        for _ in range(count)
    ]


def assert_gapless(rows: list, capacity: int) -> int:
    """Assert that sequences are contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(deadline=None, max_examples=300)
@given(_LENGTHS)
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed, remainder = reduce_by_dominance(Counter(lengths), 30)
    bins = expand_patterns(fixed)
    remaining_lengths = list(Counter(remainder).elements())
    assert sorted(sum(bins, remaining_lengths)) == sorted(lengths)
    assert all(sum(contents) <= 30 for contents in bins)
    assert len(bins) + optimal_bin_count(remaining_lengths, 30) == optimal_bin_count(
        lengths, 30
    )


def test_dominance_reduction_on_known_example():
    fixed, _ = reduce_by_dominance(
        Counter([99, 94, 79, 64, 50, 46, 43, 37, 32, 19, 18]), 100
    )
    assert expand_patterns(fixed)[:4] == [[99], [94], [79, 19], [64, 32]]
    assert reduce_by_dominance({10: 50}, 100) == ([], {10: 50})


@given(st.lists(st.integers(1, 30), max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        feasible_loads = [load for load in loads if load + length <= 30]
        if feasible_loads:
            loads.remove(max(feasible_loads))
        loads.append(max(feasible_loads, default=0) + length)
    bins = expand_patterns(best_fit_decreasing(Counter(lengths), 30))
    assert sorted(map(sum, bins)) == sorted(loads)
    assert sorted(sum(bins, [])) == sorted(lengths)


def test_plan_size_does_not_grow_with_corpus_size():
    histogram = {length: 10**9 + 7919 * length**2 for length in range(1, 1025)}
    fixed, remainder = reduce_by_dominance(histogram, 1024)
    assert len(fixed) + len(best_fit_decreasing(remainder, 1024)) < 3 * 1024


def test_packing_preserves_all_tokens_of_edge_case_documents(
    spark, vocabulary, plain_ids
):
    texts = [*EDGE_CASE_TEXTS, prose(3000, 1), " a" * 31, " a" * 32, " a" * 63]
    chunks_df = tokenize_and_chunk(documents(spark, texts), vocabulary, 32)
    packed_df = pack_chunks(chunks_df, 32, ["doc_id", "piece"])
    rows = packed_df.orderBy("doc_id", "piece").collect()
    assert_gapless(rows, 32)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for doc_id, text in enumerate(texts):
        doc_rows = [row for row in rows if row.doc_id == doc_id]
        ids = []
        for chunk_index, row in enumerate(doc_rows):
            assert (row.piece, row.start) == (chunk_index, len(ids))
            assert chunk_index == 0 or row.length == 32
            assert row.offset in sequences[row.sequence_id].starts
            stored_ids = np.frombuffer(sequences[row.sequence_id].ids, "<u4")
            ids += stored_ids[row.offset : row.offset + row.length].tolist()
        assert ids == plain_ids(text)


def test_null_keys_duplicate_rows_and_column_name_collisions(spark, vocabulary):
    docs_df = make_documents_with_ids(
        spark, [(None, "a"), (None, "b"), (1, "c"), (1, "c")]
    )
    colliding_cols = {name: lit("mine") for name in ("offset", "rank", "row", "lane")}
    chunks_df = tokenize_and_chunk(
        docs_df.withColumn("piece", lit(9)), vocabulary, 4
    ).withColumns(colliding_cols)
    rows = pack_chunks(chunks_df, 4, ["doc_id"]).collect()
    assert (len(rows), assert_gapless(rows, 4)) == (4, 2)
    assert {(row.piece, row.rank, row.row, row.lane) for row in rows} == {
        (0, *["mine"] * 3)
    }


def test_empty_input(spark, vocabulary):
    assert pack_chunks(
        tokenize_and_chunk(documents(spark, []), vocabulary, 8), 8, ["doc_id"]
    ).isEmpty()


def test_oversized_chunk_raises(spark):
    with pytest.raises(Exception, match="between 1 and 8"):
        pack_chunks(
            spark.createDataFrame([(1, 9)], "doc_id long, length int"), 8, ["doc_id"]
        )


def test_packing_is_independent_of_partitioning(spark, configure):
    chunks_df = spark.range(600).withColumn("length", col("id") % 3 + 2)
    baseline = sorted(pack_chunks(chunks_df, 10, ["id"]).collect())
    configure("spark.sql.shuffle.partitions", 5)
    assert (
        sorted(pack_chunks(chunks_df.repartition(7), 10, ["id"]).collect()) == baseline
    )


def test_sample_corpus_packs_with_under_one_percent_padding(
    spark, data_root, plain_ids
):
    data_dir = str(data_root / "sf0.01")
    rows = packed_documents(spark, data_dir).collect()
    doc_rows = read_corpus_table(spark, data_dir, "documents").collect()
    ids = {row.doc_id: np.array(plain_ids(row.text), "<u4") for row in doc_rows}
    assert sum(row.length for row in rows) == sum(map(len, ids.values()))
    assert all(
        r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start :][: r.length]) for r in rows
    )
    assert assert_gapless(rows, 1024) < 1.01 * sum(row.length for row in rows) / 1024
