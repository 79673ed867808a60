"""Jobs that run each operator on a directory of corpus tables, using production settings.

The directory contains ``NAME.parquet`` for ``documents`` (doc_id, text), ``labels`` (doc_id,
quality), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, length, sha2, size, transform

from boxledger.llm.embedding_dedup import GraphSearch, embedding_groups
from boxledger.llm.line_crf import LineCrf
from boxledger.llm.merge_dropout import encode_with_dropout
from boxledger.llm.minhash import near_duplicate_groups
from boxledger.llm.packing import tokenize_and_chunk, pack_chunks
from boxledger.llm.personal_data import with_spans
from boxledger.llm.quality import MIN_SCORE, fit_quality_model, with_quality
from boxledger.llm.recognizers import CORE_RECOGNIZERS
from boxledger.llm.shards import write_training_shards
from boxledger.llm.shingles import MinHash
from boxledger.llm.site_templates import extract_main_text
from boxledger.llm.tokens import Vocabulary, tokenizer_file
from boxledger.llm.url_rules import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from boxledger.llm.winnowing import with_fingerprints
from boxledger.sources.folders import resolve_target_folder
from boxledger.sources.tables import table_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_BPE_FILE = "piece_bpe_32k.model"
PACKED_LENGTH, PACKED_END_ID = 1024, 2
END_OF_TEXT_ID = 50256
_CHUNK_ORDER = ("doc_id", "piece", "ids_crc32")

# Each rule is (verdict, host, path).
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings with a cosine similarity of at least 0.9."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return embedding_groups(embeddings, GraphSearch(threshold=0.9))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_template_subtrees")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 85% of their three-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(documents, MinHash(words=3, percent=85))


def training_shards(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as binary shards in training order and return the slot index."""
    vocabulary = Vocabulary.from_file(
        tokenizer_file(BYTE_BPE_FILE, tokenizer_dir), END_OF_TEXT_ID
    )
    documents = read_corpus_table(spark, data_dir, "documents")
    return write_training_shards(
        documents, vocabulary, resolve_target_folder(spark, target)
    ).index(spark)


def _chunk_with_checksums(documents: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    vocabulary = Vocabulary.from_file(
        tokenizer_file(BYTE_BPE_FILE, tokenizer_dir), PACKED_END_ID
    )
    return tokenize_and_chunk(documents, vocabulary, PACKED_LENGTH).withColumn(
        "ids_crc32", crc32("ids")
    )


def pack_tokens(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk with its token ``ids``, their checksum and its packed position."""
    return pack_chunks(
        _chunk_with_checksums(documents, tokenizer_dir), PACKED_LENGTH, _CHUNK_ORDER
    )


def place_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's packed position, with a checksum instead of its token IDs."""
    chunks = _chunk_with_checksums(documents, tokenizer_dir).drop("ids")
    return pack_chunks(chunks, PACKED_LENGTH, _CHUNK_ORDER)


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack all documents into 1024-token sequences, aiming for the fewest sequences."""
    return place_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document so that any shared twelve-word sequence can be detected."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return with_fingerprints(documents).select("doc_id", "fingerprint")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def fit_corpus_quality_model(spark: SparkSession, data_dir: str) -> LineCrf:
    """Fit the quality model on the labelled documents, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    return fit_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return with_quality(documents, fit_corpus_quality_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )


def dropout_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Encode every document with 10% BPE dropout and check that it decodes losslessly."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model_file = tokenizer_file(PIECE_BPE_FILE, tokenizer_dir)
    encoded = encode_with_dropout(documents, model_file, dropout=0.1, seed=seed)
    return encoded.select(
        "doc_id", "ids", size("ids").cast("long").alias("n_tokens"), "lossless"
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, spark.createDataFrame(list(rules), RULE_SCHEMA)).drop(
        "url"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in every document, with counts and a digest for the core PII kinds."""
    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", formatted)

    return with_spans(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
