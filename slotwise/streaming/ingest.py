"""Incrementally ingest newly delivered files into the raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.plans.ingest import raw_rows
from slotwise.plans.ledger import Ledger
from slotwise.session import map_concurrently
from slotwise.sources.deliveries import (
    FILE_KEYS,
    Deliveries,
    filter_by_manifest,
    get_first_deliveries,
)
from slotwise.sources.judging import OK, bad_lines, has_status, judge_lines
from slotwise.sources.manifest import Manifest, Source
from slotwise.storage.lake import Lake
from slotwise.storage.scratch import stashed
from slotwise.streaming.runner import Flow, batch_name, run_available_now, with_batch_id


def ingest_arrivals(
    lake: Lake, file_stream: DataFrame, deliveries: Deliveries, manifest: Manifest
) -> None:
    """Append the valid lines of every file that has not been loaded yet, exactly once.

    ``file_stream`` is the file listing of ``deliveries`` as a stream. Streaming the file names and reading
    the contents per batch lets each file be validated against its own header. The audit table ``loaded_files``
    tracks the names, so redelivered files are skipped. Invalid lines go to
    ``<source>_stream_quarantine`` and do not block the rest of their file.
    """
    file_stream = filter_by_manifest(file_stream, manifest, lake.environment)
    ledger = lake.audit("loaded_files")
    ledger.create(with_batch_id(file_stream, 0).schema)
    for source in manifest:
        table = lake.raw(source.name, source.partition_column)
        if Ledger(lake, source).n_loads():
            raise ValueError(
                f"{table.path} is filled by full loads; appending the same files would double its rows"
            )
        table.create(source.raw_schema)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The ledger is the source of truth for a batch's files, so a retried batch loads the same ones.
        new_files = (
            get_first_deliveries(batch_df)
            .join(ledger.read(), FILE_KEYS, "left_anti")
            .select(*batch_df.columns)
        )
        ledger.append_once(batch_name(batch_id), with_batch_id(new_files, batch_id))
        files = ledger.read().where(F.col("batch_id") == batch_id)
        map_concurrently(
            lake.spark,
            lambda source: _append_source_batch(
                lake, deliveries, files, source, batch_id
            ),
            manifest,
        )

    run_available_now(lake, Flow("file_arrivals", file_stream, load_batch))


def _append_source_batch(
    lake: Lake, deliveries: Deliveries, files: DataFrame, source: Source, batch_id: int
) -> None:
    source_files = filter_by_manifest(files, [source])
    with stashed(judge_lines(deliveries.lines(source_files), source)) as validated_df:
        lake.audit(f"{source.name}_stream_quarantine").append_once(
            batch_name(batch_id), bad_lines(validated_df)
        )
        lake.raw(source.name).append_once(
            batch_name(batch_id),
            raw_rows(validated_df.where(has_status(OK)), source_files),
        )
