"""Handle reloads, where a source redelivers an entire day partition."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_reloads(
    reloads: DataFrame, day_column: str = "day"
) -> tuple[list[date], DataFrame]:
    """Return the reloaded days and the rows from each day's latest reload.

    Rows with the same day and ``load_day`` belong to one reload. The days are returned as a list, one
    entry per partition, so callers can use them for partition pruning on the stored table.
    """
    latest_load_by_day = dict(
        reloads.where(F.col(day_column).isNotNull())
        .groupBy(day_column)
        .agg(F.max("load_day"))
        .collect()
    )
    latest_keys = [f"{day} {load_day}" for day, load_day in latest_load_by_day.items()]
    reload_key = F.concat(
        F.col(day_column).cast("string"), F.lit(" "), F.col("load_day").cast("string")
    )
    return sorted(latest_load_by_day), reloads.where(reload_key.isin(latest_keys))
