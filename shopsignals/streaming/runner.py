"""Write a stream to a store with exactly-once semantics.

Rows can arrive days late and must not be dropped, so no stream sets a watermark. Results are
updated in place instead, and each micro-batch rewrites only the affected partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shopsignals.jobs.incremental import MergeFunction
from shopsignals.plans.scratch import materialize
from shopsignals.reporting import JobError
from shopsignals.sources.filesystem import Folder
from shopsignals.sources.store import Draft, Store

_CHECKPOINT = "_checkpoint"


def start(
    stream: DataFrame,
    output: str,
    merge: MergeFunction,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Merge each micro-batch into the store at ``output``, resuming from the checkpoint.

    With ``trigger_interval`` (such as "1 minute") the query runs indefinitely; otherwise it stops
    after processing the available data. The batch ID is committed with the changes, which makes
    replays idempotent.
    """
    spark = stream.sparkSession
    if "batch" in Store(spark, output).notes and not Folder(spark, output).has(
        _CHECKPOINT
    ):
        # Batch IDs would restart at zero, and new batches would be skipped as replays.
        raise JobError(
            f"{output} has lost its {_CHECKPOINT} folder; start anew in another folder"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store(spark, output)
        if batch_id <= store.notes.get("batch", -1):
            # Already committed, but streaming state advances only if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
            return
        with store.commit(batch=batch_id) as txn:
            merge(batch, txn)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{output}/{_CHECKPOINT}")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


def materialize_batch(batch: DataFrame, txn: Draft) -> DataFrame:
    """Materialize a stateful stream's micro-batch for a merge that joins it or reads it twice.

    Otherwise each read would rerun the stateful operator. A stateful stream's session also has
    adaptive query execution disabled, so it cannot split a hot key.
    """
    return materialize(batch, txn.spark)
