import re
from functools import reduce

import pytest
import xxhash
from pyspark.sql.functions import lit

from boxledger.llm.winnowing import (
    CHARACTERS,
    WITH_SHORT_TEXTS,
    Winnowing,
    format_fingerprint,
    find_shared_passages,
    jaccard_similarity,
    with_fingerprints,
)
from tests.comparison import get_physical_plan
from tests.llm.corpus import collect_by_id, documents, make_documents_with_ids, words


def reference_winnow(tokens: list[str], k: int, window: int) -> list[dict]:
    """Hash every k-gram from scratch and select the rightmost minimum hash in each window."""

    def update_hash(acc: int, token: str) -> int:
        return (acc << 1 | acc >> 63) % 2**64 ^ xxhash.xxh64_intdigest(
            token.encode(), 42
        )

    gram_starts = range(max(1, len(tokens) - k + 1))
    hashes = [
        (reduce(update_hash, tokens[i : i + k], 0) + 2**63) % 2**64 - 2**63
        for i in gram_starts
    ]
    windows = [
        gram_starts[i : i + window]
        for i in range(max(1, len(gram_starts) - window + 1))
    ]
    selected = {
        min(reversed(positions), key=hashes.__getitem__)
        for positions in windows
        if tokens
    }
    return [{"hash": hashes[i], "position": i} for i in sorted(selected)]


@pytest.mark.parametrize(("k", "window"), [(5, 8), (1, 1), (3, 5), (2, 100)])
def test_fingerprints_match_reference_implementation(spark, k, window):
    token_lists = [
        words(count, count) for count in [*range(16), *range(48, 64), 107, 108, 20_000]
    ]
    token_lists += [["same"] * 130, ["ab", "cd"] * 70]
    df = with_fingerprints(
        documents(spark, map(" ".join, token_lists)), Winnowing(k, window)
    )
    assert collect_by_id(df, "fingerprint") == [
        reference_winnow(tokens, k, window) for tokens in token_lists
    ]


def test_ignores_case_whitespace_and_punctuation(spark):
    texts = [
        "Été, au  café!\nOui — non; 東京",
        "été au café oui non 東 京",
        None,
        "",
        " ?! ",
    ]
    tokens = "été au café oui non 東 京".split()
    word_fingerprints = collect_by_id(
        with_fingerprints(documents(spark, texts)), "fingerprint"
    )
    assert word_fingerprints == [reference_winnow(tokens, 5, 8)] * 2 + [[]] * 3
    char_df = with_fingerprints(documents(spark, texts), Winnowing(4, 3, CHARACTERS))
    assert collect_by_id(char_df, "fingerprint")[0] == reference_winnow(
        list("".join(tokens)), 4, 3
    )


def test_finds_every_shared_passage_of_guaranteed_length(spark):
    source = [f"w{i}" for i in range(200)]
    quotes = [
        words(30, start) + source[start : start + Winnowing().guarantee]
        for start in range(0, 188, 3)
    ]
    df = documents(spark, map(" ".join, [source, *quotes]))
    matches = find_shared_passages(with_fingerprints(df)).where("source = 0").collect()
    offsets = {(row.doc_id, row.source_position - row.position + 30) for row in matches}
    assert offsets == set(enumerate(range(0, 188, 3), start=1))


def test_jaccard_similarity_and_fingerprint_formatting(spark):
    first = " ".join(words(900, 1))
    second = " ".join(words(900, 2))
    pairs = [
        (first, first),
        (first, f"{first} {second}"),
        (first, second),
        ("", None),
        ("", "a"),
    ]
    left = Winnowing().fingerprint("a")
    right = Winnowing().fingerprint("b")
    df = spark.createDataFrame(pairs, "a string, b string")
    similarities, formatted = zip(
        *df.select(jaccard_similarity(left, right), format_fingerprint(right)).collect()
    )
    assert similarities == (1, pytest.approx(0.5, abs=0.05), 0, 1, 0)
    assert formatted[3:] == (
        "",
        f"{reference_winnow(['a'], 5, 8)[0]['hash'] % 2**64:X}:0",
    )


def test_short_text_fingerprints_include_character_hashes(spark):
    token_lists = [[f"w{n}" for n in range(count)] for count in (0, 1, 5, 24, 25)]
    df = with_fingerprints(
        documents(spark, map(" ".join, token_lists)), WITH_SHORT_TEXTS
    )
    for tokens, fingerprint in zip(
        token_lists, collect_by_id(df, "fingerprint"), strict=True
    ):
        char_entries = (
            reference_winnow(list("".join(tokens)), 3, 1) if len(tokens) <= 24 else []
        )
        tagged_entries = [
            {**entry, "position": ~entry["position"]} for entry in char_entries
        ]
        assert fingerprint == reference_winnow(tokens, 5, 8) + tagged_entries


def test_similarity_of_short_and_long_text_uses_word_hashes(spark):
    pair = tuple(" ".join(f"w{n}" for n in range(count)) for count in (24, 30))
    scores = (
        jaccard_similarity(*map(config.fingerprint, "ab"))
        for config in (Winnowing(), WITH_SHORT_TEXTS)
    )
    word_score, combined_score = (
        spark.createDataFrame([pair], "a string, b string").select(*scores).first()
    )
    assert combined_score == word_score > 0


def test_handles_edge_cases_without_python_udfs_or_shuffle(spark):
    df = make_documents_with_ids(
        spark, [(None, "a b"), (1, "a b"), (1, "a b")]
    ).withColumn("fingerprint", lit(0))
    result_df = with_fingerprints(df)
    assert not re.search(
        "EvalPython|Arrow|Pandas|Exchange", get_physical_plan(result_df)
    )
    assert (
        result_df.toArrow()["fingerprint"].to_pylist()
        == [reference_winnow(["a", "b"], 5, 8)] * 3
    )
    assert find_shared_passages(result_df).isEmpty()
    assert with_fingerprints(documents(spark, [])).isEmpty()
