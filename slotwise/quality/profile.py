"""Column profiling for the raw tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.events import Events
from slotwise.functions.numbers import zero_if_null, sum_if
from slotwise.functions.text import normalize_text
from slotwise.operators.literals import create_literal_df
from slotwise.operators.unions import union_all
from slotwise.schemas import IMPRESSION_KEYS, PAYS, PRINTS, TAPS
from slotwise.storage.scratch import stash


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, min, max and most frequent value in a single scan.

    Each column has its own grouping set, in which all other columns are null. Ordering by a struct
    of all columns therefore orders by that column's values in their native type.
    """
    columns = df.columns
    grouped_column_name = F.coalesce(
        *(F.when(F.grouping(column) == 0, column) for column in columns)
    )
    frequencies_df = df.groupingSets([[column] for column in columns], *columns).agg(
        grouped_column_name.alias("column_name"), F.count("*").alias("n")
    )
    zero_counts_df = create_literal_df(
        df.sparkSession,
        [(column, 0) for column in columns],
        "column_name string, n long",
    )
    frequency = F.col("n")
    value_str = F.coalesce(*(F.col(column).cast("string") for column in columns))
    value_sort_key = F.when(value_str.isNotNull(), F.struct(*columns))
    frequency_sort_key = F.when(value_str.isNotNull(), F.struct(-frequency, *columns))
    return (
        union_all([frequencies_df, zero_counts_df])
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("n_rows"),
            sum_if(value_str.isNull(), frequency).alias("n_null"),
            F.count(value_str).alias("n_distinct"),
            F.min_by(value_str, value_sort_key).alias("min_value"),
            F.max_by(value_str, value_sort_key).alias("max_value"),
            F.min_by(value_str, frequency_sort_key).alias("top_value"),
            zero_if_null(F.max(F.when(value_str.isNotNull(), frequency))).alias(
                "top_count"
            ),
        )
    )


def profile_sources(events: Events) -> DataFrame:
    """Profile each source column of prints, taps and pays."""
    source_dfs: Mapping[str, DataFrame] = {
        PRINTS: events.prints.select(*IMPRESSION_KEYS),
        TAPS: events.taps.select(*IMPRESSION_KEYS),
        PAYS: events.pays.select(
            F.col("day").alias("pay_date"), "total", "user_id", "value_prop"
        ),
    }
    return union_all(
        profile_columns(df).select(F.lit(source).alias("source"), "*")
        for source, df in source_dfs.items()
    )


def spelling_variants(events: Events) -> DataFrame:
    """Find offer codes that differ only in case, padding or Unicode form, and map each to the most frequent spelling.

    The training table joins on exact codes, so each variant accumulates a separate history.
    """
    offer_events_df = events.log().where(F.col("value_prop").isNotNull())
    counts_df = offer_events_df.groupBy("value_prop").agg(F.count("*").alias("n_rows"))
    spellings_df = stash(
        counts_df.withColumn("normal_form", normalize_text("value_prop"))
    )
    most_frequent_spelling = F.min_by(
        "value_prop", F.struct(-F.col("n_rows"), "value_prop")
    )
    variant_groups_df = (
        spellings_df.groupBy("normal_form")
        .agg(
            F.count("*").alias("n_spellings"), most_frequent_spelling.alias("preferred")
        )
        .where(F.col("n_spellings") > 1)
    )
    return spellings_df.join(variant_groups_df, "normal_form").select(
        "value_prop", "normal_form", "preferred", "n_rows"
    )
