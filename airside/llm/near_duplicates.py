"""Cluster near-duplicate documents using LSH banding of DartMinHash signatures.

Each document is represented as a bag of word shingles, weighted by count. Two documents share an
edge if their weighted Jaccard similarity meets a threshold. Clusters are the connected components.

1. Deduplicate documents with identical bags to a single representative.
2. Assign representatives that match on a whole signature band to the same bucket. A bucket's centre
   is the member with the most bucket collisions, and buckets sharing a centre form a neighbourhood.
3. Compute exact similarities from the texts in each neighbourhood, in tiles of bounded size. A
   small neighbourhood fits in one tile. In a large one, members are first compared only with the
   centre, which resolves a group of near duplicates in a linear number of comparisons. Only members
   that do not match the centre are then compared with all the others. As a result, bucket sizes are
   not capped and no match within a bucket is lost.

Each tile emits one edge per document that it merges into a cluster, rather than all matching pairs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from airside.llm.arrays import mix64, segment_sums, to_binary, to_list_array
from airside.llm.batches import append_arrow_columns, arrow_schema, build_arrow_table
from airside.llm.darts import dart_signatures
from airside.llm.ids import deduplicate_by_key, with_ids, without_ids
from airside.llm.shingles import Bags
from airside.operators.graph import connected_components
from airside.operators.joins import skew_safe_join
from airside.sources.scratch import materialize

# Bytes of text per tile side. Rounding short texts up to a minimum size also bounds the row count.
TILE_BYTES = 1 << 20
MIN_TEXT_BYTES = 2 << 10

# Compute signatures in small batches, since even the shortest text needs about a thousand darts.
_BAGS_PER_BATCH = 64
_EDGES_SCHEMA = "centre bigint, a bigint, b bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s**band_size)**bands``.
    With the defaults, this false negative rate is 1 in 20,000 at the threshold and 1 in 5 billion
    at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5


def near_duplicate_classes(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id``, the smallest id in its cluster.

    Texts are split on whitespace and lowercased. A text shorter than the shingle size forms a
    single shingle, so it matches only exact duplicates; null and empty texts are duplicates of each
    other. Rows with the same id are deduplicated, keeping the greatest text. Rows with a null id
    are dropped, empty input returns no rows, and other columns are ignored.
    """
    docs = deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text")
    return _assign_classes(docs, config, tile_bytes)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster, preserving all columns.

    If several rows have that id, one with the greatest text is kept. All null-id rows are kept.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    duplicates = _assign_classes(docs, config, TILE_BYTES).filter(
        col("doc_id") != col("class_id")
    )
    return without_ids(docs, materialize(duplicates.select("doc_id")), "doc_id")


def _assign_classes(
    docs: DataFrame, config: SimilarityConfig, tile_bytes: int
) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull()
    )
    signatures = materialize(_compute_signatures(texts, config))
    representatives = materialize(
        signatures.groupBy("bag", "buckets").agg(
            *(F.min(name).alias(name) for name in ("doc_id", "bytes"))
        )
    )
    edges = _build_similarity_edges(
        materialize(_build_neighbourhoods(representatives)), texts, config, tile_bytes
    )

    components = connected_components(edges)
    min_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    clusters = skew_safe_join(components, min_ids, ["component"], "inner")
    doc_nodes = signatures.join(
        representatives.select("bag", col("doc_id").alias("node")), "bag"
    )
    return doc_nodes.join(clusters, "node", "left").select(
        "doc_id", coalesce("class_id", "node").alias("class_id")
    )


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace ``text`` with its size (``bytes``), fingerprint (``bag``) and LSH ``buckets``."""

    def flatten_with_offsets(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            matrix.ravel().view(np.int64),
            np.arange(len(matrix) + 1) * matrix.shape[1],
        )

    def hash_batch(batch: pa.Array) -> list:
        shingles, counts, offsets = bags = Bags.of(batch, config.shingle_words)
        hash_sums = [
            segment_sums(h * counts.view(np.uint64), offsets)
            for h in (shingles, mix64(shingles))
        ]
        signature_size = config.bands * config.band_size
        signatures = [
            dart_signatures(*bag_batch, signature_size)
            for bag_batch in bags.batches(_BAGS_PER_BATCH)
        ]
        buckets = (
            mix64(np.vstack(signatures))
            .reshape(len(batch), config.bands, -1)
            .sum(axis=2)
        )
        return [
            to_binary(*flatten_with_offsets(np.column_stack(hash_sums))),
            to_list_array(*flatten_with_offsets(buckets)),
        ]

    texts_with_size = texts.withColumn(
        "bytes", greatest(octet_length("text"), lit(MIN_TEXT_BYTES))
    )
    return append_arrow_columns(
        texts_with_size, hash_batch, "bag binary, buckets array<bigint>"
    ).drop("text")


def _build_neighbourhoods(representatives: DataFrame) -> DataFrame:
    """Return distinct (``centre``, ``doc_id``, ``bytes``) rows for documents in shared buckets."""
    doc_buckets = representatives.select(
        "doc_id", "bytes", explode("buckets").alias("bucket")
    )
    shared_buckets = doc_buckets.groupBy("bucket").count().filter(col("count") > 1)
    total_bucket_size = F.sum("count").over(Window.partitionBy("doc_id"))
    members = skew_safe_join(doc_buckets, shared_buckets, ["bucket"], "inner")
    members = materialize(members.withColumn("company", total_bucket_size))
    centre = F.max(struct("company", "doc_id"))["doc_id"]
    centres = members.groupBy("bucket").agg(centre.alias("centre"))
    members_with_centre = skew_safe_join(members, centres, ["bucket"], "inner")
    return members_with_centre.select("centre", "doc_id", "bytes").distinct()


def _build_similarity_edges(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig, tile_bytes: int
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as all matches within neighbourhoods."""
    texts = materialize(with_ids(texts, members, "doc_id"))
    # A text cannot be split, so cap its size to avoid allocating more tiles than there are texts.
    n_blocks = ceil(F.sum(least("bytes", lit(tile_bytes // 2))) / tile_bytes)
    members = skew_safe_join(
        members, members.groupBy("centre").agg(n_blocks.alias("columns")), ["centre"]
    )
    is_centre = col("doc_id") == col("centre")
    is_large = col("columns") > 1

    first_pass = members.withColumns(
        {"is_probe": is_centre | ~is_large, "rows": lit(1)}
    )
    first_pass_edges = materialize(_compare_candidates(first_pass, texts, config))

    matched_docs = first_pass_edges.withColumnRenamed("b", "doc_id")
    second_pass = members.filter(is_large & ~is_centre).join(
        matched_docs, ["centre", "doc_id"], "left"
    )
    second_pass = materialize(second_pass.withColumn("is_probe", col("a").isNull()))
    probe_block_counts = (
        second_pass.filter("is_probe").groupBy("centre").agg(n_blocks.alias("rows"))
    )
    return first_pass_edges.union(
        _compare_candidates(
            skew_safe_join(second_pass, probe_block_counts, ["centre"], "inner"),
            texts,
            config,
        )
    )


def _compare_candidates(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare each probe with every member of its neighbourhood and return the resulting edges.

    A neighbourhood's tiles form a ``rows`` by ``columns`` grid. Each member is replicated to every
    tile in one column, and each probe is also replicated to every tile in one row.
    """
    row, column = (pmod(xxhash64("doc_id"), col(name)) for name in ("rows", "columns"))

    def tile_sequence(start: Column, count_col: str, step: Column) -> Column:
        return sequence(start, start + (col(count_col) - 1) * step, step)

    column_tiles = tile_sequence(column, "rows", col("columns"))
    row_tiles = tile_sequence(row * col("columns"), "columns", lit(1))
    assigned_tiles = when(
        col("is_probe"), array_union(column_tiles, row_tiles)
    ).otherwise(column_tiles)
    is_probe_in_tile = col("is_probe") & (floor(col("tile") / col("columns")) == row)
    schema = arrow_schema(_EDGES_SCHEMA)
    return (
        members.join(texts, "doc_id")
        .withColumn("tile", explode(assigned_tiles))
        .select("centre", "tile", "doc_id", "text", is_probe_in_tile.alias("is_probe"))
        .groupBy("centre", "tile")
        .applyInArrow(
            lambda tile: build_arrow_table(_spanning_edges(tile, config), schema),
            _EDGES_SCHEMA,
        )
    )


def _spanning_edges(tile: pa.Table, config: SimilarityConfig) -> list:
    """Return column arrays of the edges from each cluster's root probe to its members in a tile."""
    probes = np.flatnonzero(tile["is_probe"].to_numpy())
    bags = Bags.of(tile["text"], config.shingle_words)
    roots = np.arange(len(tile))
    for probe, similarities in zip(probes, bags.similarities(probes)):
        is_matched_root = np.zeros(len(tile), bool)
        is_matched_root[roots[similarities >= config.threshold]] = True
        roots[is_matched_root[roots]] = roots[probe]
    non_roots = np.flatnonzero(roots != np.arange(len(tile)))
    doc_ids = tile["doc_id"].to_numpy()
    return [
        tile["centre"][: len(non_roots)],
        doc_ids[roots[non_roots]],
        doc_ids[non_roots],
    ]
