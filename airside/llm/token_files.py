"""Binary files of Simple-8b encoded token ids that a trainer can read without Spark.

A directory contains ``part-NNNNNN.s8b`` files, ordered by ``doc_id`` within and across files, and a
Parquet table ``index`` with one row per segment. Each file is a sequence of little-endian segments:

    8 bytes      "S8BTOK01"
    6 x uint64   the number of entries in each of the following arrays
    int64        doc_ids
    int64        bounds: the token ids of document i are ids[bounds[i]:bounds[i + 1]]
    uint64       words           }
    uint32       word_offsets    } as in airside.llm.simple8b.PackedIds
    uint32       escaped         }
    uint32       escape_offsets  }

Every array is padded to a multiple of eight bytes. The index is committed last, so its presence
means the directory is complete.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from airside.llm.arrays import to_binary
from airside.llm.batches import arrow_schema, split_batches_by_bytes, build_arrow_table
from airside.llm.simple8b import PackedIds, pack
from airside.llm.tokens import ENCODING_BATCH_BYTES, broadcast_encoder
from airside.session import get_shuffle_partitions

MAGIC = b"S8BTOK01"

INDEX_SCHEMA = """
    file string, byte_offset bigint, n_bytes bigint, first_doc_id bigint, last_doc_id bigint,
    start_in_file bigint, n_tokens bigint
"""
DOCUMENT_IDS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

_ARRAY_TYPES = ("<i8", "<i8", "<u8", "<u4", "<u4", "<u4")


@dataclass(frozen=True)
class Segment:
    """The packed token ids of a run of consecutive documents."""

    doc_ids: np.ndarray
    bounds: np.ndarray
    ids: PackedIds

    def to_bytes(self) -> bytes:
        """Serialize the segment to its on-disk format."""
        arrays = [self.doc_ids, self.bounds, *vars(self.ids).values()]
        parts = [MAGIC, np.array([len(array) for array in arrays], "<u8").tobytes()]
        for array, dtype in zip(arrays, _ARRAY_TYPES, strict=True):
            data = array.astype(dtype, copy=False).tobytes()
            parts += [data, bytes(-len(data) % 8)]
        return b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> "Segment":
        """Deserialize the segment at the start of ``data`` without copying."""
        if data[: len(MAGIC)] != MAGIC:
            raise ValueError("Not a segment of a token file")
        sizes = np.frombuffer(data, "<u8", len(_ARRAY_TYPES), len(MAGIC))
        arrays, offset = [], len(MAGIC) + sizes.nbytes
        for size, dtype in zip(sizes.tolist(), _ARRAY_TYPES):
            arrays.append(np.frombuffer(data, dtype, size, offset))
            offset += arrays[-1].nbytes + -arrays[-1].nbytes % 8
        return cls(arrays[0], arrays[1], PackedIds(*arrays[2:]))


def write_token_files(
    docs: DataFrame, path: str, end_id: int, vocabulary: str | None = None
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write the token ids in ``doc_id`` order.

    ``path`` is a new directory, given as an absolute path or a URI that every executor can reach.
    A null or empty text produces only ``end_id``. Rows with duplicate ids are all written, ordered
    by text; rows with a null id are dropped. Empty input produces an empty index, and other columns
    are ignored. Task retries are idempotent: the file is atomically replaced with the same content.
    """
    encoder = broadcast_encoder(docs.sparkSession, vocabulary, end_id)
    index_schema = arrow_schema(INDEX_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = split_batches_by_bytes(batches, "text", ENCODING_BATCH_BYTES)
        if (first_batch := next(batches, None)) is None:
            return
        fs, root = _resolve_filesystem(path)
        fs.create_dir(root)
        file_name = f"part-{TaskContext.get().partitionId():06d}.s8b"
        temp_path = f"{root}/.{file_name}.{uuid4().hex}"
        index_rows, start = [], 0
        with fs.open_output_stream(temp_path) as output:
            for batch in chain([first_batch], batches):
                ids, bounds = encoder.get().encode(batch["text"])
                doc_ids = batch["doc_id"].to_numpy()
                offset = output.tell()
                size = output.write(Segment(doc_ids, bounds, pack(ids)).to_bytes())
                index_rows.append(
                    (file_name, offset, size, doc_ids[0], doc_ids[-1], start, len(ids))
                )
                start += len(ids)
        fs.move(temp_path, f"{root}/{file_name}")
        yield from build_arrow_table(
            map(list, zip(*index_rows)), index_schema
        ).to_batches()

    (
        docs.select(col("doc_id").cast("long"), "text")
        .filter(col("doc_id").isNotNull())
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_partition, INDEX_SCHEMA)
        .write.parquet(f"{path}/index")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per stored document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the total token count of all preceding documents. ``ids`` holds little-endian
    unsigned 32-bit integers.
    """
    schema = arrow_schema(DOCUMENT_IDS_SCHEMA)

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(path)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                segment = Segment.from_bytes(
                    file.read_at(entry["n_bytes"], entry["byte_offset"])
                )
            bounds = segment.bounds
            ids = to_binary(segment.ids.unpack(0, bounds[-1]), bounds)
            starts = entry["file_start"] + entry["start_in_file"] + bounds[:-1]
            columns = [segment.doc_ids, starts, np.diff(bounds), ids]
            yield from build_arrow_table(columns, schema).to_batches()

    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")
    # One row per file (at most one per write task), so the global window and broadcast are cheap.
    file_totals = index.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    file_start = F.sum("total").over(Window.orderBy("file")) - col("total")
    file_starts = broadcast(file_totals.select("file", file_start.alias("file_start")))
    return (
        index.join(file_starts, "file")
        .repartitionByRange(get_shuffle_partitions(spark), "file", "byte_offset")
        .mapInArrow(read_segments, DOCUMENT_IDS_SCHEMA)
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path or URI to a PyArrow filesystem and a path within it."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))
