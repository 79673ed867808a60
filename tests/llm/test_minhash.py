import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from boxledger.llm import minhash as minhash_module
from boxledger.llm.jobs import document_duplicates
from boxledger.llm.minhash import drop_near_duplicates, near_duplicate_groups
from boxledger.llm.shingles import MinHash
from tests.comparison import assert_matches_statement
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_with_ids,
    reference_connected_components,
    words,
)


def shingles(text: str | None, size: int) -> set[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + size])
        for i in range(max(1, len(tokens) - size + 1))
        if tokens
    }


def brute_force_groups(texts: list, minhash: MinHash) -> list[tuple]:
    shingle_sets = [shingles(text, minhash.words) for text in texts]
    edges = [
        (left, right)
        for (left, a), (right, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= minhash.percent * len(a | b)
    ]
    component_ids = reference_connected_components(range(len(texts)), edges)
    return [
        (i, len(shingle_sets[i]), component_ids[i], component_ids[i] == i)
        for i in component_ids
    ]


def make_near_duplicate_corpus() -> list[str | None]:
    """Build clusters around the similarity threshold, a transitive chain, and texts sharing a passage."""
    rng, word_lists = random.Random(3), []
    for cluster, size in enumerate([150, 40, 6, 2, 2]):
        for _ in range(size):
            edited = words(100, cluster)
            for _ in range(rng.randrange(5)):
                edited[rng.randrange(100)] = f"edit{rng.randrange(3)}"
            word_lists.append(edited)
    word_lists += [words(400, 10)[i : i + 100] for i in range(0, 300, 6)]
    word_lists += [words(60, 11) + words(rng.randrange(25), 100 + i) for i in range(60)]
    word_lists += [words(30_000, 12), words(29_000, 12)]
    # Pairs with Jaccard similarity of exactly 85% and 80% at the two shingle sizes, and one word below each.
    word_lists += [
        words(n, seed)
        for seed, lengths in enumerate([(102, 87), (102, 86)], 20)
        for n in lengths
    ]
    word_lists += [
        words(n, seed)
        for seed, lengths in enumerate([(104, 84), (104, 83)], 30)
        for n in lengths
    ]
    texts = [*map(" ".join, word_lists), *EDGE_CASE_TEXTS * 2]
    texts += ["ONE\r", "TWO\vwords", "É", "é", "a\xa0b", "a b"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("minhash", "block_documents"), [(MinHash(3, 85), 8), (MinHash(), 128)]
)
def test_groups_match_brute_force(spark, minhash, block_documents):
    texts = make_near_duplicate_corpus()
    docs_df = documents(spark, texts)
    groups_df = near_duplicate_groups(docs_df, minhash, block_documents=block_documents)
    assert sorted(map(tuple, groups_df.collect())) == brute_force_groups(texts, minhash)


def test_copies_similar_only_to_original_need_no_cross_block_probes(spark, monkeypatch):
    rng, texts = random.Random(5), []
    for copy_id in range(300):
        edited = words(200, 1)
        for position in rng.sample(range(200), 5):
            edited[position] = f"edit{copy_id}"
        texts.append(" ".join(edited))
    texts.insert(150, " ".join(words(200, 1)))

    cell_dfs = []
    original_visited_cells = minhash_module._visited_cells

    def spy(*args):
        cell_dfs.append(original_visited_cells(*args))
        return cell_dfs[-1]

    monkeypatch.setattr(minhash_module, "_visited_cells", spy)
    groups_df = near_duplicate_groups(
        documents(spark, texts), MinHash(3, 85), block_documents=8
    )
    assert {row.component_id for row in groups_df.collect()} == {0}
    assert cell_dfs[0].isEmpty()


def test_signature_matches_follow_binomial_distribution():
    minhash, texts = MinHash(words=1), []
    for pair in range(500):
        tokens = [f"{pair}-{i}" for i in range(100)]
        texts += [" ".join(tokens[:90]), " ".join(tokens[10:])]
    signatures = minhash.signatures(minhash.shingle_sets(pa.array(texts)))
    matches = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert matches.mean() == pytest.approx(64 * 0.8, abs=0.5)
    assert matches.std() == pytest.approx(np.sqrt(64 * 0.8 * 0.2), rel=0.15)
    assert matches.min() >= minhash.min_matches
    assert MinHash(percent=100).min_matches == 64


def test_null_keys_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (None, "a"),
        (None, "a"),
        (5, "a"),
        (5, "a"),
        (6, "A"),
        (6, "b"),
        (7, "b"),
        (8, None),
    ]
    colliding_cols = {
        name: lit("mine") for name in ("id", "row", "kept", "node", "place")
    }
    deduped = drop_near_duplicates(
        make_documents_with_ids(spark, rows).withColumns(colliding_cols)
    ).collect()
    assert sorted((row[:2] for row in deduped), key=str) == [
        (5, "a"),
        (8, None),
        *[(None, "a")] * 2,
    ]
    assert {row[2:] for row in deduped} == {("mine",) * 5}


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_statement(
        document_duplicates(spark, data_dir), "document_duplicates", data_dir
    )


def test_node_probes_each_block_once_regardless_of_shared_key_count(spark, monkeypatch):
    n_members = 200
    n_singletons = 30
    n_blocks = 40
    n_keys = 20
    nodes_df = spark.range(n_members + n_singletons).selectExpr(
        "id AS node",
        "100 AS n_shingles",
        "0L AS home",
        f"if(id < {n_members}, id % {n_blocks}, {n_blocks}) AS block",
        f"if(id < {n_members}, 0, id) AS group",
        f"struct(if(id < {n_members}, {n_members}, 1) AS count, group) AS standing",
        *(
            f"sequence(1L, {n_keys}L) AS {name}"
            for name in ("prefix", "signature", "shingles")
        ),
    )
    joined_dfs = []
    original_join = type(nodes_df).join

    def spy(*args):
        joined_dfs.append(original_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(type(nodes_df), "join", spy)
    cells_df = minhash_module._visited_cells(nodes_df, 128)
    assert cells_df.where("probes").count() == n_singletons * n_blocks
    assert max(df.count() for df in joined_dfs) <= (n_members + n_singletons) * n_keys
