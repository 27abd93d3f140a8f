"""Run checkpointed streaming queries that can be stopped at any point and resumed."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from airside.sources.mart import Mart


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger interval for a stream.

    If ``every_seconds`` is set, the job polls for new files indefinitely and never returns.
    """

    files_per_batch: int | None = 1_000
    every_seconds: int | None = None


def run_stream(
    stream: DataFrame,
    mart: Mart,
    name: str,
    process_batch: Callable[[DataFrame, int], object],
    trigger_config: Pace,
) -> None:
    """Call ``process_batch`` with each non-empty micro-batch and its batch id.

    The checkpoint is stored in the mart, alongside the tables it describes. After a restart, the
    last batch may be replayed, so ``process_batch`` must be idempotent.
    """

    def process_if_nonempty(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            process_batch(batch, batch_id)

    checkpoint = f"{mart.root}/checkpoints/{name}"
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_if_nonempty
    )
    if trigger_config.every_seconds is None:
        query = writer.trigger(availableNow=True).start()
    else:
        query = writer.trigger(
            processingTime=f"{trigger_config.every_seconds} seconds"
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
