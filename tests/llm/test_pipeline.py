from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from boxledger.llm.jobs import place_documents
from boxledger.llm.packing import assemble_sequences
from tests.llm.corpus import make_documents_with_ids, prose
from tests.llm.test_packing import assert_gapless
from tests.llm.test_quality import LABEL_SCHEMA, junk

CLEAN_TEXTS = {n: prose(10 * (n % 40 + 3), n) for n in range(60)}
# The email address is synthetic.
PII_TEXT = prose(90, 200) + " Write to jo@mail.example today."


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    junk_texts = {n: junk(10 * (n % 9 + 1), n) for n in range(100, 130)}
    extra_rows = [
        (200, PII_TEXT),
        (201, CLEAN_TEXTS[20]),
        (202, CLEAN_TEXTS[30] + " More."),
        (203, None),
        (204, ""),
    ]
    df = make_documents_with_ids(
        spark,
        [*CLEAN_TEXTS.items(), (1, CLEAN_TEXTS[1]), *junk_texts.items(), *extra_rows],
    )
    columns = {"lang": lit(None).cast("string"), "n_chars": length("text").cast("long")}
    corpus_dir = tmp_path_factory.mktemp("corpus")
    df.withColumns({**columns, "score": lit(7)}).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels_df = spark.createDataFrame(
        [(n, int(n in CLEAN_TEXTS)) for n in (*CLEAN_TEXTS, *junk_texts)], LABEL_SCHEMA
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, data_dir, tmp_path, plain_ids):
    chunks = corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert all(df.schema == source_df.schema for df in stage_dfs)

    filtered, deduped, masked = (sorted(df.collect()) for df in stage_dfs)
    assert [row.doc_id for row in filtered] == sorted([*CLEAN_TEXTS, 1, 200, 201, 202])
    assert [row[:2] for row in deduped] == [*CLEAN_TEXTS.items(), (200, PII_TEXT)]
    texts = {**CLEAN_TEXTS, 200: PII_TEXT.replace("jo@mail.example", "<EMAIL>")}
    assert masked == [
        (doc_id, text, None, len(text), 7) for doc_id, text in texts.items()
    ]

    assert_gapless(chunks, 1024)
    for doc_id, text in texts.items():
        assert sum(row.length for row in chunks if row.doc_id == doc_id) == len(
            plain_ids(text)
        )


def test_packing_stage_output_includes_token_ids(spark, plain_ids):
    texts = [prose(2000, 1), CLEAN_TEXTS[3], CLEAN_TEXTS[9], "", None]
    docs_df = make_documents_with_ids(spark, list(enumerate(texts)))
    packed_df = corpus_pipeline.pack_documents(spark, docs_df, "")
    assembled = assemble_sequences(packed_df).collect()
    sequences = {row.sequence_id: np.frombuffer(row.ids, "<u4") for row in assembled}
    placements = sorted(packed_df.drop("ids").collect())
    ids = [[] for _ in texts]
    for row in placements:
        ids[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert ids == list(map(plain_ids, texts))
    assert placements == sorted(place_documents(docs_df).collect())


def test_stages_handle_edge_case_rows_and_column_name_collisions(
    spark, data_dir, plain_ids
):
    long_text = prose(30_000, 300)
    rows = [
        (None, CLEAN_TEXTS[9]),
        (None, None),
        (1, ""),
        (2, long_text),
        (2, long_text),
        (3, long_text),
        (4, None),
    ]
    col_names = (
        "n_chars id row place score node kept length piece ids offset spans a.b".split()
    )
    docs_df = make_documents_with_ids(spark, rows).withColumns(
        dict.fromkeys(col_names, lit(None).cast("long"))
    )
    *stage_dfs, chunks_df = (
        stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES
    )

    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    filtered, deduped, masked = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert filtered == {None: 1, 2: 2, 3: 1}
    assert deduped == {None: 2, 1: 1, 2: 1, 4: 1}
    assert masked == Counter(doc_id for doc_id, _ in rows)
    chunks = chunks_df.collect()
    assert_gapless(chunks, 1024)
    assert sum(row.length for row in chunks) == sum(
        len(plain_ids(text)) for _, text in rows
    )


def test_empty_input(spark, data_dir):
    empty_df = spark.read.parquet(f"{data_dir}/documents.parquet").where("doc_id < 0")
    assert all(
        stage(spark, empty_df, data_dir).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )
