"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and processes the full output of the previous stage. All but the last preserve their input columns,
including any extra ones. Every stage accepts an empty table, and nulls in columns other than
``doc_id`` and ``text`` are passed through.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from airside.llm.decontamination import decontaminate
from airside.llm.jobs import SEQUENCE_END_ID, read_table
from airside.llm.near_duplicates import drop_near_duplicates
from airside.llm.packing import pack_documents
from airside.llm.quality import fit_quality_model
from airside.llm.repeats import remove_repeats
from airside.sources.scratch import materialize

# Above this fraction of benchmark words, a document counts as a benchmark copy and is dropped.
MAX_BENCHMARK_OVERLAP = 0.5


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts."""
    return fit_quality_model(docs).filter(docs)


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact or near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen passages and drop documents that lose all their words.

    Documents that had no words to begin with are kept.
    """
    should_keep = (col("n_removed") == 0) | (col("n_removed") < col("n_words"))
    return _apply_text_transform(
        docs, lambda df: remove_repeats(df).filter(should_keep)
    )


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them.

    Documents with no words are kept.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    should_keep = col("n_hit") <= MAX_BENCHMARK_OVERLAP * col("n_words")
    return _apply_text_transform(
        docs, lambda df: decontaminate(df, benchmark).filter(should_keep)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning each piece with its token ids."""
    return pack_documents(docs, SEQUENCE_END_ID).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", keep_clean),
    ("near_duplicates", keep_originals),
    ("repeated_passages", cut_repeats),
    ("decontamination", cut_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, preserving the input columns and recomputing ``n_chars``."""
    core_columns = ("doc_id", "text", "n_chars")
    safe_names = [
        name if name in core_columns else f"_{i}" for i, name in enumerate(docs.columns)
    ]
    transformed = transform(docs.toDF(*safe_names)).withColumn(
        "n_chars", length("text").cast("long")
    )
    return transformed.select(*safe_names).toDF(*docs.columns)
