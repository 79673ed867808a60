import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from boxledger.llm.feistel import FeistelPermutation
from boxledger.llm.shards import TrainingShards, write_training_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_documents_with_ids,
    prose,
)

TEXTS = [*EDGE_CASE_TEXTS, *(prose(20 * n, n) for n in range(1, 9))]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_one_to_one_and_invertible(size):
    permutation = FeistelPermutation(size, seed=5)
    indices = np.arange(size)
    slots = permutation.forward(indices)
    assert sorted(slots) == list(indices)
    assert list(permutation.inverse(slots)) == list(indices)


def test_permutation_is_uncorrelated_and_seed_dependent():
    indices = np.arange(20_000)
    slots_a, slots_b = (
        FeistelPermutation(len(indices), seed).forward(indices) for seed in (1, 2)
    )
    for left, right in (
        (indices, slots_a),
        (slots_a, slots_b),
        (slots_a[1:], slots_a[:-1]),
    ):
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.03


def test_large_permutation_needs_no_lookup_table():
    permutation = FeistelPermutation(3 * 10**15, seed=-1)
    indices = np.array([0, 3 * 10**15 - 1])
    assert list(permutation.inverse(permutation.forward(indices))) == list(indices)
    with pytest.raises(ValueError):
        permutation.forward(indices + 1)


@pytest.fixture(scope="module")
def write(spark, vocabulary, tmp_path_factory):
    def write_to_temp_dir(df, **options):
        output_dir = tmp_path_factory.mktemp("shards") / "first epoch"
        write_training_shards(df, vocabulary, str(output_dir), 16, 25, **options)
        return output_dir, TrainingShards.open(spark, str(output_dir))

    return write_to_temp_dir


@pytest.fixture(scope="module")
def written(spark, write):
    return write(documents(spark, TEXTS).coalesce(1))


def test_shard_files_store_corpus_at_fixed_stride(spark, written, plain_ids):
    output_dir, shards = written
    token_doc_ids = [
        doc_id for doc_id, text in enumerate(TEXTS) for _ in plain_ids(text)
    ]
    index = shards.index(spark).orderBy("sequence").collect()
    tokens = []
    for row in index:
        assert (row.shard, row.byte_offset // 32) == divmod(row.slot, 25)
        sequence_bytes = (output_dir / f"shard-{row.shard:06d}.bin").read_bytes()[
            row.byte_offset :
        ][:32]
        assert zlib.crc32(sequence_bytes) == row.crc32
        assert row.doc_ids == sorted(set(token_doc_ids[len(tokens) :][:16]))
        tokens += np.frombuffer(sequence_bytes, "<u2")[: row.n_tokens].tolist()
    assert tokens == [token for text in TEXTS for token in plain_ids(text)]
    expected = FeistelPermutation(len(index), seed=0).forward(np.arange(len(index)))
    assert [row.slot for row in index] == list(expected)
    assert sum(path.stat().st_size for path in output_dir.glob("*.bin")) == 32 * len(
        index
    )


def test_reading_resumes_from_any_slot(spark, written):
    _, shards = written
    sequences = np.concatenate(list(shards.batches()))
    for start in (1, 25, 60):
        assert np.array_equal(
            np.concatenate(list(shards.batches(start))), sequences[start:]
        )
    assert (
        collect_by_id(shards.read(spark, 37), "ids", "slot") == sequences[37:].tolist()
    )
    assert not list(shards.batches(len(sequences)))


def test_sequence_order_depends_only_on_seed(spark, write, written, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    baseline = np.concatenate(list(written[1].batches())).tolist()
    same_seed, different_seed = (
        np.concatenate(
            list(write(documents(spark, TEXTS).coalesce(1), seed=seed)[1].batches())
        )
        for seed in (0, 1)
    )
    assert same_seed.tolist() == baseline != different_seed.tolist()
    assert sorted(different_seed.tolist()) == sorted(baseline)


@pytest.mark.parametrize("waves", [1, 7])
def test_shard_data_and_index_are_independent_of_wave_count(
    spark, write, written, waves
):
    outputs = written[1], write(documents(spark, TEXTS).coalesce(1), waves=waves)[1]
    assert np.array_equal(
        *(np.concatenate(list(shards.batches())) for shards in outputs)
    )
    expected_index, actual_index = (
        sorted(shards.index(spark).collect()) for shards in outputs
    )
    assert expected_index == actual_index


def test_streams_make_output_independent_of_row_order_and_partitioning(spark, write):
    rows = [*enumerate(TEXTS), (None, "no key"), (3, "a second text for one key")]
    dfs = make_documents_with_ids(spark, rows).coalesce(1), make_documents_with_ids(
        spark, rows[::-1]
    ).repartition(5)
    expected, actual = (
        np.concatenate(list(write(df, streams=4)[1].batches())) for df in dfs
    )
    assert np.array_equal(expected, actual)


def test_null_keys_duplicate_rows_and_column_name_collisions(spark, write, plain_ids):
    rows = [
        (None, prose(30, 1)),
        (1, "twice"),
        (1, "twice"),
        (2, None),
        (3, prose(30, 2)),
    ]
    _, shards = write(
        make_documents_with_ids(spark, rows).withColumns(
            {"slot": lit(0), "key": lit("x")}
        )
    )
    lengths = collect_by_id(shards.index(spark), "n_tokens", "slot")
    stored_ids = [
        ids[:n].tolist()
        for ids, n in zip(np.concatenate(list(shards.batches())), lengths)
    ]
    assert Counter(sum(stored_ids, [])) == Counter(
        sum((plain_ids(text) for _, text in rows), [])
    )


def test_empty_input(spark, write):
    _, shards = write(documents(spark, []))
    assert shards.index(spark).isEmpty() and shards.read(spark).isEmpty()


def test_overwriting_completed_shards_raises(spark, vocabulary, written):
    with pytest.raises(FileExistsError):
        write_training_shards(documents(spark, ["new"]), vocabulary, str(written[0]))
