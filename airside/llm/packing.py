"""Pack documents into fixed-length training sequences that follow a target source mixture.

Each source is a token queue, and each sequence is one round of deficit round-robin. A queue is
credited with its share of the capacity left by the preceding queues. It emits the integer part of
that credit as tokens and carries the remainder, its deficit, over to the next sequence.

The deficits after any number of sequences can be computed directly with integer arithmetic. Each
task can therefore resume the schedule at its own offset without waiting for other tasks, and the
result matches a single sequential pass over the data.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, count
from math import lcm

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    lit,
    rpad,
    shiftright,
    struct,
    xxhash64,
)

from airside.llm.arrays import sizes_to_offsets, from_binary, to_binary
from airside.llm.batches import (
    append_arrow_columns,
    arrow_schema,
    split_batches_by_bytes,
    build_arrow_table,
)
from airside.llm.tokens import ENCODING_BATCH_BYTES, broadcast_encoder
from airside.session import get_shuffle_partitions
from airside.sources.literals import create_literal_df
from airside.sources.scratch import materialize

SEQUENCE_LENGTH = 4096
BUCKETS_PER_PARTITION = 8

PIECES_SCHEMA = """
    doc_id bigint, source string, doc_tokens bigint, start bigint, length bigint,
    sequence_id bigint, offset bigint, ids binary
"""


class DeficitRoundRobin:
    """Deficit round-robin scheduler for queues with known sizes and positive integer weights.

    Queues are visited in order of exhaustion. This redistributes an empty queue's capacity
    proportionally among the others, so every sequence except the last is full.
    """

    def __init__(
        self, token_counts: Sequence[int], weights: Sequence[int], sequence_length: int
    ):
        order = sorted(
            range(len(token_counts)),
            key=lambda q: Fraction(token_counts[q], weights[q]),
        )
        suffix_weights = list(accumulate(weights[queue] for queue in reversed(order)))[
            ::-1
        ]
        self._visits = [
            (token_counts[q], weights[q], suffix_weight)
            for q, suffix_weight in zip(order, suffix_weights)
        ]
        self._places = {queue: index for index, queue in enumerate(order)}
        self._length = sequence_length

    def turns(self, queue: int, position: int) -> Iterator[tuple[int, int, int]]:
        """Yield a queue's (sequence, offset, length) allocations, starting at token ``position``."""
        visits = self._visits[: self._places[queue] + 1]
        first_sequence = (self._room_needed(visits, position + 1) - 1) // self._length
        served = [0] * len(visits)
        deficits = [0] * len(visits)

        def run_round(capacity: int) -> tuple[int, int]:
            """Run one round through ``queue``; return its allocation and the remaining capacity."""
            for index, (token_count, weight, suffix_weight) in enumerate(visits):
                credit, deficits[index] = divmod(
                    deficits[index] + capacity * weight, suffix_weight
                )
                allocated = min(credit, token_count - served[index])
                served[index] += allocated
                capacity -= allocated
            return allocated, capacity

        # Fast-forward: one round with the capacity of all earlier sequences gives the same deficits.
        run_round(first_sequence * self._length)
        for sequence in count(first_sequence):
            allocated, capacity = run_round(self._length)
            if length := min(allocated, served[-1] - position):
                yield sequence, self._length - capacity - length, length
            if served[-1] == visits[-1][0]:
                return

    @staticmethod
    def _room_needed(visits: Sequence[tuple[int, int, int]], target_tokens: int) -> int:
        """Return the minimum total capacity at which the last queue emits ``target_tokens``."""
        *preceding, (_, weight, suffix_weight) = visits
        capacity = -(-target_tokens * suffix_weight // weight)
        for token_count, weight, suffix_weight in reversed(preceding):
            capacity = min(
                capacity + token_count,
                (capacity - 1) * suffix_weight // (suffix_weight - weight) + 1,
            )
        return capacity


def pack_documents(
    docs: DataFrame,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    mixture: Mapping[str, float] | None = None,
    vocabulary: str | None = None,
    max_queues: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Split documents (``doc_id``, ``source``, ``text``) into pieces assigned to sequences.

    A piece holds ``length`` of its document's ``doc_tokens`` token ids, beginning at ``start``, and
    is placed at ``offset`` in ``sequence_id``. ``ids`` is encoded as little-endian uint32. Every
    token belongs to exactly one piece, and only the last sequence can be short.

    ``mixture`` maps sources to their share of each sequence. Unlisted sources split the remainder
    in proportion to their size, so by default every sequence matches the corpus distribution. When
    a source is exhausted, the others keep their relative proportions. Listed sources and the
    ``max_queues`` largest others get dedicated queues; the rest share one. Documents within a queue
    are shuffled using ``seed``.

    Null or empty text encodes to just ``eos_id``, and a null source is treated as its own source.
    Duplicate rows and rows with a null id are all packed. Empty input produces no pieces. Other
    columns are ignored.
    """
    mixture = dict(mixture or {})
    if sequence_length < 1 or min(mixture.values(), default=1) <= 0:
        raise ValueError("The sequence length and all shares must be positive")
    encoded_df = materialize(_encode(docs, eos_id, vocabulary))
    sources, token_counts = _build_source_queues(encoded_df, mixture, max_queues)
    shares = [mixture.get(source) for source in sources] + [None]
    scheduler = DeficitRoundRobin(
        token_counts, _compute_queue_weights(token_counts, shares), sequence_length
    )

    queues_df = create_literal_df(
        docs.sparkSession, enumerate(sources), "queue int, name string"
    )
    queued_df = encoded_df.join(
        broadcast(queues_df), col("source").eqNullSafe(col("name")), "left"
    )
    return _cut(
        _with_queue_offsets(queued_df.fillna({"queue": len(sources)}), seed), scheduler
    )


def assemble_sequences(
    pieces_df: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one padded row per sequence.

    Returns ``sequence_id``, ``n_tokens``, ``piece_offsets`` and ``ids``. The offsets mark the
    boundaries that attention must not cross during training.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(pad_id.to_bytes(4, "little"))
    return (
        pieces_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.offset").alias("piece_offsets"),
            rpad(concatenated_ids, 4 * sequence_length, padding).alias("ids"),
        )
    )


def _encode(docs: DataFrame, eos_id: int, vocabulary: str | None) -> DataFrame:
    """Tokenize each document, storing ids in the narrowest type that fits the vocabulary."""
    encoder = broadcast_encoder(docs.sparkSession, vocabulary, eos_id)

    def encode_batch(texts: pa.Array) -> list:
        ids, offsets = encoder.get().encode(texts)
        return [np.diff(offsets), to_binary(ids, offsets)]

    input_df = docs.select(
        col("doc_id").cast("long"), col("source").cast("string"), "text"
    )
    added_schema = "doc_tokens bigint, ids binary"
    return append_arrow_columns(
        input_df, encode_batch, added_schema, batch_bytes=ENCODING_BATCH_BYTES
    ).drop("text")


def _build_source_queues(
    encoded_df: DataFrame, mixture: Mapping[str, float], max_queues: int
) -> tuple[list[str | None], list[int]]:
    """Return the sources with a dedicated queue and the token count of each queue.

    The count for the shared queue, if there is one, comes last.
    """
    in_mixture = col("source").isin(*mixture).eqNullSafe(True)
    top_sources = (
        encoded_df.groupBy("source")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .orderBy(in_mixture.desc(), desc("tokens"), "source")
        .take(len(mixture) + max_queues)
    )
    token_counts = [row.tokens for row in top_sources]
    shared_tokens = (encoded_df.agg(F.sum("doc_tokens")).first()[0] or 0) - sum(
        token_counts
    )
    return [row.source for row in top_sources], (
        [*token_counts, shared_tokens] if shared_tokens else token_counts
    )


def _compute_queue_weights(
    token_counts: Sequence[int], shares: Sequence[float | None]
) -> list[int]:
    """Convert shares to integer weights. Queues without a share are weighted by token count."""
    explicit_shares = [
        None if share is None else Fraction(str(share))
        for share in shares[: len(token_counts)]
    ]
    # If explicit shares sum to 1 or more, unlisted sources get a minimal share until the listed
    # ones are exhausted.
    remaining_share = max(1 - sum(filter(None, explicit_shares)), Fraction(1, 10_000))
    unlisted_tokens = sum(
        size for size, share in zip(token_counts, explicit_shares) if share is None
    )
    resolved_shares = [
        share or remaining_share * Fraction(size, unlisted_tokens)
        for size, share in zip(token_counts, explicit_shares)
    ]
    scale = lcm(*(share.denominator for share in resolved_shares))
    return [int(share * scale) for share in resolved_shares]


def _with_queue_offsets(queued_df: DataFrame, seed: int) -> DataFrame:
    """Add ``position``, the number of tokens that precede each document in its queue.

    Each queue is sorted by a hash whose leading bits split it into evenly sized buckets (``lane``).
    This spreads the cumulative sum across tasks and avoids skew when one source has most rows.
    """
    bucket_bits = (
        BUCKETS_PER_PARTITION * get_shuffle_partitions(queued_df.sparkSession)
    ).bit_length()
    sort_key = xxhash64(lit(seed), "doc_id", "doc_tokens")
    bucketed_df = queued_df.withColumns(
        {"rank": sort_key, "lane": shiftright(sort_key, 64 - bucket_bits)}
    )

    def exclusive_cumsum(column: str, window: WindowSpec) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(column).over(running_window) - col(column)

    bucket_offsets_df = (
        bucketed_df.groupBy("queue", "lane")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .withColumn(
            "lane_start",
            exclusive_cumsum("tokens", Window.partitionBy("queue").orderBy("lane")),
        )
    )
    bucket_window = Window.partitionBy("queue", "lane").orderBy(
        "rank", "doc_id", "source", "ids"
    )
    position = col("lane_start") + exclusive_cumsum("doc_tokens", bucket_window)
    return bucketed_df.join(bucket_offsets_df, ["queue", "lane"]).select(
        "doc_id", "source", "doc_tokens", "ids", "queue", position.alias("position")
    )


def _cut(positioned_df: DataFrame, scheduler: DeficitRoundRobin) -> DataFrame:
    schema = arrow_schema(PIECES_SCHEMA)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "ids"):
            columns = (
                batch[name].to_pylist() for name in ("queue", "position", "doc_tokens")
            )
            pieces = np.array(list(_split_into_pieces(scheduler, zip(*columns))))
            row_indices, starts, lengths, sequence_ids, offsets = pieces.T
            id_bytes, _ = from_binary(batch["ids"], np.uint8)
            ids = id_bytes.view(f"<u{len(id_bytes) // lengths.sum()}").astype("<u4")
            doc_columns = (
                batch.select(["doc_id", "source", "doc_tokens"])
                .take(row_indices)
                .columns
            )
            piece_columns = [
                starts,
                lengths,
                sequence_ids,
                offsets,
                to_binary(ids, sizes_to_offsets(lengths)),
            ]
            yield from build_arrow_table(
                [*doc_columns, *piece_columns], schema
            ).to_batches()

    return positioned_df.mapInArrow(split_documents, PIECES_SCHEMA)


def _split_into_pieces(
    scheduler: DeficitRoundRobin, docs: Iterable[tuple[int, int, int]]
) -> Iterator[tuple]:
    """Split documents across queue allocations, yielding (row, start, length, sequence, offset)."""
    cursor = None
    for row_index, (queue, position, size) in enumerate(docs):
        if (queue, position) != cursor:
            allocations = scheduler.turns(queue, position)
            capacity = 0
        start = 0
        while start < size:
            if not capacity:
                sequence, offset, capacity = next(allocations)
            length = min(capacity, size - start)
            yield row_index, start, length, sequence, offset
            start = start + length
            offset = offset + length
            capacity = capacity - length
        cursor = (queue, position + size)
