"""Jobs that run the operators on a directory of corpus tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from airside.llm.decontamination import decontaminate
from airside.llm.main_text import extract_main_text
from airside.llm.near_duplicates import near_duplicate_classes
from airside.llm.packing import SEQUENCE_LENGTH, pack_documents
from airside.llm.quality import fit_quality_model
from airside.llm.repeats import remove_repeats
from airside.llm.token_files import read_token_files, write_token_files
from airside.llm.top_k import top_k
from airside.llm.toxicity import fit_toxicity_model
from airside.sources.scratch import new_scratch_path

# End-of-document token ids for packed sequences and for token files.
SEQUENCE_END_ID = 2
FILE_END_ID = 1


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a corpus table, such as ``documents``, ``pages`` or ``benchmark``."""
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, with its length in characters."""
    texts = extract_main_text(read_table(spark, source_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def nearest_vectors(
    spark: SparkSession, source_dir: str, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Find the top k inner products for each vector whose id is a multiple of ``query_step``.

    Components are first quantised by flooring to units of 1/64, so scores are exact integers.
    """

    def quantise(component: Column) -> Column:
        # floor() would convert NaN or infinity to a finite number.
        return when(
            F.abs(component) < float("inf"), floor(64 * component.cast("double"))
        )

    vectors = read_table(spark, source_dir, "embeddings").select(
        "vec_id", transform("embedding", quantise).alias("embedding")
    )
    matches = top_k(vectors.filter(col("vec_id") % query_step == 0), vectors, k)
    return matches.withColumn("score", col("score").try_cast("long"))


def packed_pieces(
    spark: SparkSession,
    source_dir: str,
    sequence_length: int = SEQUENCE_LENGTH,
    vocabulary: str | None = None,
) -> DataFrame:
    """Pack documents into training sequences and return each chunk's position and checksum."""
    docs = read_table(spark, source_dir, "documents")
    return pack_documents(
        docs, SEQUENCE_END_ID, sequence_length, vocabulary=vocabulary
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def quality_scores(
    spark: SparkSession, source_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score and classify each document as clean prose or junk, using a model fit without labels."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return fit_quality_model(docs).score(docs, threshold).drop("text")


def duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by the smallest id, which is kept."""
    clusters = near_duplicate_classes(read_table(spark, source_dir, "documents"))
    return clusters.withColumn("keep", col("doc_id") == col("class_id"))


def store_token_ids(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    output_dir = target_dir or new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, source_dir, "documents"), output_dir, FILE_END_ID, vocabulary
    )
    stored_tokens = read_token_files(spark, output_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_passages(
    spark: SparkSession, source_dir: str, window: int = 20
) -> DataFrame:
    """Count each document's words removed as duplicates of earlier text, and hash the remainder."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    # The pattern skips single spaces, which make up most separators and need no replacement.
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return remove_repeats(docs, window).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many words of each document match the benchmark, and which items they match."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return decontaminate(docs, read_table(spark, source_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(
    spark: SparkSession, source_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Predict each document's toxicity probability, holding out 25% of the labels from training."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity_model(
        docs, read_table(spark, source_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= threshold).cast("int")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
