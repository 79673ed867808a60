"""Transform raw documents into packed training sequences in four persisted stages.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output
and ``sf_dir`` is the directory of corpus tables. All stages but the last preserve the columns of
``docs``, including any extra ones, and every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from boxledger.llm.jobs import fit_corpus_quality_model, pack_tokens, read_corpus_table
from boxledger.llm.minhash import drop_near_duplicates
from boxledger.llm.personal_data import mask_personal_data
from boxledger.llm.quality import drop_low_quality
from boxledger.llm.shingles import MinHash
from boxledger.sources.folders import read_parquet, resolve_target_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or empty text.

    The classifier is trained on the labelled documents in ``sf_dir`` and scores rows on text only.
    """
    return drop_low_quality(docs, fit_corpus_quality_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80 percent five-word shingle overlap), keeping each group's lowest id.

    Rows with the same id are deduplicated. All rows with a null id or with no words are kept.
    """
    return drop_near_duplicates(docs, MinHash(words=5, percent=80))


def mask_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and recompute ``n_chars``. No rows are dropped; null text stays null."""
    return mask_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's chunks into 1024-token sequences. Null text is treated as empty.

    Each chunk includes its token ``ids``, so ``assemble_sequences`` needs no other input.
    """
    return pack_tokens(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_documents),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, writing each output under ``target``."""
    target = resolve_target_folder(spark, target)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{target}/{name}")
        docs = read_parquet(spark, result_df.schema, f"{target}/{name}")
    return docs
