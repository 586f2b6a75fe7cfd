"""Run streaming queries until all available input has been processed."""

import logging
from collections.abc import Callable, Sequence
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotwise.storage.lake import Lake
from slotwise.storage.scratch import stashed
from slotwise.storage.table import Table

logger = logging.getLogger(__name__)

Sink = Callable[[DataFrame, int], object]
APPEND, UPDATE = "append", "update"


@dataclass(frozen=True)
class Flow:
    """A stream and its micro-batch sink. Spark replays an interrupted batch, so ``sink`` must be idempotent."""

    name: str
    stream: DataFrame
    sink: Sink
    output_mode: str = APPEND


def run_available_now(lake: Lake, *flows: Flow) -> None:
    """Run the flows concurrently, each from its checkpoint in the lake's state zone, until no input is left."""
    queries: list[StreamingQuery] = []
    try:
        for flow in flows:
            sink = (
                _wrap_sink_with_materialization(lake.spark, flow.sink)
                if flow.output_mode == UPDATE
                else flow.sink
            )
            # Batches run on a Spark-managed thread, so copy the context to propagate this job's scratch directory.
            writer = flow.stream.writeStream.foreachBatch(
                partial(copy_context().run, sink)
            ).trigger(availableNow=True)
            queries.append(
                writer.start(
                    outputMode=flow.output_mode,
                    checkpointLocation=lake.path("state", flow.name),
                )
            )
        for flow, query in zip(flows, queries):
            query.awaitTermination()
            if _count_dropped_rows(query):
                logger.warning(
                    "%s got rows for days it had closed: loads must arrive in order",
                    flow.name,
                )
    finally:
        for query in queries:
            query.stop()


def batch_name(batch_id: int) -> str:
    """Return the change ID that a table uses to record a batch as applied."""
    return f"batch-{batch_id}"


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", F.lit(batch_id).cast("long"))


def append_flow(stream: DataFrame, table: Table, output_mode: str = APPEND) -> Flow:
    """Build a flow that appends each batch of ``stream`` to ``table`` exactly once."""
    table.create(stream.schema)
    return Flow(
        table.name,
        stream,
        lambda batch_df, batch_id: table.append_once(batch_name(batch_id), batch_df),
        output_mode,
    )


def upsert_flow(totals: DataFrame, table: Table, keys: Sequence[str]) -> Flow:
    """Build a flow that upserts a streaming aggregation into ``table``. Updates are totals, so retries are safe."""
    table.create(totals.schema)
    return Flow(
        table.name, totals, lambda updates, _: table.upsert(updates, keys), UPDATE
    )


def _count_dropped_rows(query: StreamingQuery) -> int:
    return sum(
        op.numRowsDroppedByWatermark
        for progress in query.recentProgress
        for op in progress.stateOperators
    )


def _wrap_sink_with_materialization(spark: SparkSession, sink: Sink) -> Sink:
    """Fully materialize each stateful batch once, whether ``sink`` reads it many times or not at all.

    The batch is passed to the sink in the main session, because AQE is disabled in a stateful
    query's own session.
    """

    def materialize_and_write(batch_df: DataFrame, batch_id: int) -> None:
        with stashed(batch_df, spark) as materialized_df:
            sink(materialized_df, batch_id)

    return materialize_and_write
