"""Measure the data loss caused by rejecting entire files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.numbers import safe_divide, sum_if
from slotwise.operators.unions import union_all
from slotwise.sources.deliveries import (
    Deliveries,
    filter_by_manifest,
    get_latest_deliveries,
)
from slotwise.sources.judging import BAD_LINE, OK, has_status, judge_lines
from slotwise.sources.manifest import Manifest, Source


def count_lost_rows_by_day(
    deliveries: Deliveries, manifest: Manifest, environment: str
) -> DataFrame:
    """Count the records a full load ingests and the valid records lost in rejected files, per source and day.

    A file can span several days, so its validation result alone does not show which days need redelivery.
    Lines in a file with an invalid header cannot be dated and are excluded from all counts.
    """
    files = get_latest_deliveries(
        filter_by_manifest(deliveries.listing(), manifest, environment)
    )

    def get_line_statuses(source: Source) -> DataFrame:
        validated_lines = judge_lines(
            deliveries.lines(filter_by_manifest(files, [source])), source
        )
        day = F.col("record")[source.partition_column]
        return validated_lines.select(
            "file_id", F.lit(source.name).alias("source"), day.alias("day"), "status"
        )

    is_rejected = F.col("is_refused")
    valid_count = F.col("n_good")
    return (
        union_all(map(get_line_statuses, manifest))
        .groupBy("file_id", "source", "day")
        .agg(
            F.count_if(has_status(OK)).alias("n_good"),
            F.bool_or(has_status(BAD_LINE)).alias("has_bad_line"),
        )
        .withColumn(
            "is_refused", F.bool_or("has_bad_line").over(Window.partitionBy("file_id"))
        )
        .where(valid_count > 0)
        .groupBy("source", "day")
        .agg(
            sum_if(~is_rejected, valid_count).alias("n_loaded"),
            sum_if(is_rejected, valid_count).alias("n_lost"),
            F.count_if(is_rejected).alias("n_refused_files"),
        )
        .withColumn(
            "lost_share", safe_divide("n_lost", F.col("n_loaded") + F.col("n_lost"))
        )
    )
