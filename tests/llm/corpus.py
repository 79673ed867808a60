"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "an be co da el fi go hu in jo ka lu mé no or pi qu ra st ü ve wo".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "two  words ",
    "it's  a\n\n b \n c\u00a0 d\u2003 e\u0085 f  ",
    "naïve café 東京タワー 😀 שלום \x00\x1f",
    "a" * 300,
]


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count: int, seed: int) -> str:
    """Generate ``count`` words of text, with ten words per sentence and three sentences per line."""
    all_words = words(count, seed)
    sentences = [
        " ".join(all_words[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def collect_by_id(df: DataFrame, column: str, key: str = "doc_id") -> list:
    """Collect the values of ``column``, sorted by ``key``, which must be non-null."""
    return [
        row[column]
        for row in sorted(df.toArrow().to_pylist(), key=lambda row: row[key])
    ]


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        if labels[src] != labels[dst]:
            low, high = sorted((labels[src], labels[dst]))
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
