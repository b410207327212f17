"""Write micro-batches to a warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from waybill.operators.merge import semi_join, anti_join
from waybill.session import materialize, measure_size
from waybill.sources.warehouse import Transaction, Warehouse
from waybill.tables import Table

DEFAULT_INTERVAL = "15 minutes"


def start_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[Transaction, DataFrame], object],
    trigger_interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Apply a micro-batch every ``trigger_interval``; if it is None, process the available data and stop.

    The batch id is committed atomically with the batch's changes, so a batch replayed after a failure is a no-op.
    The checkpoint is stored in the warehouse, so a restarted query resumes where it left off.
    """
    last_batch_key = f"streams.{name}.last_batch"

    def apply_batch_once(batch: DataFrame, batch_id: int) -> None:
        with warehouse.transaction() as tx:
            if batch_id > tx.marks.get(last_batch_key, -1):
                apply_batch(tx, batch)
                tx.marks[last_batch_key] = batch_id
            else:
                # Upstream aggregations commit their state only when the batch is fully consumed.
                batch.write.format("noop").mode("append").save()

    return start_foreach_batch(
        stream, warehouse, name, apply_batch_once, trigger_interval
    )


def start_foreach_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its id, with at-least-once semantics."""
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{warehouse.root}/streams/{name}"
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def merge_batch(
    tx: Transaction,
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    reduce_rows: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge a batch into a table with one row per key and return the merged rows for the batch's keys.

    ``reduce_rows`` reduces rows with the table's schema to one row per key. It is applied to the batch, then to the
    union of that result and the existing rows, so it must be associative and commutative. If the key is the table's
    first column, only rows for the batch's keys are written.
    """
    incoming = materialize(reduce_rows(batch))
    is_copy_on_write = list(keys) != table.columns[:1]
    if not tx.folders(table):
        # Appending shuffles rows into a few files per month, which is wasted on partitions that later batches rewrite.
        write = tx.replace if is_copy_on_write else tx.append
        write(table, incoming)
        return incoming
    partition_filter = incoming if table.dated_by in keys else None
    existing = materialize(semi_join(tx.read(table, partition_filter), incoming, keys))
    merged = materialize(reduce_rows(incoming.unionByName(existing)))
    if is_copy_on_write:
        tx.upsert(table, merged, keys, replacing=existing)
        return merged
    tx.append(table, anti_join(merged, existing, keys))
    if measure_size(existing).rows:
        tx.correct(table, semi_join(merged, existing, keys))
    return merged
