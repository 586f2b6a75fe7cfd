"""Joins against small tables, joins on hot keys, and joins in which nulls match."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.nulls import all_of

BROADCAST_BYTES = 64 * 1024 * 1024
SALT_BUCKETS = 64
# A key is hot from about so many rows. They are counted in a sample, and only the hottest keys are singled out.
HOT_ROWS = 5_000
SAMPLED_SHARE = 0.01
MOST_HOT_KEYS = 10_000
# A Bloom filter of 64-bit cells. Until it has the most cells, it lets through about 1 other key in 200.
KEYS_PER_CELL = 4
BITS_PER_KEY = 4
MOST_FILTER_CELLS = 1 << 21


def estimate_size_bytes(rows: DataFrame) -> int:
    """Run ``rows`` and return a generous measure of their size in memory."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + 8 * len(rows.columns)
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def broadcast_if_small(
    lookup: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Measure ``lookup`` and mark it for broadcast if it fits. It runs twice, so stash it if it was costly.

    A larger one is shuffled like the other side, and adaptive execution splits that side's hot keys.
    """
    return (
        F.broadcast(lookup)
        if estimate_size_bytes(lookup) <= broadcast_bytes
        else lookup.hint("merge")
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Inner or left join of many ``rows`` to a far smaller ``lookup``, on keys that may be hot.

    The lookup is measured and broadcast if it fits. Otherwise the join is salted: the rows of one
    key are split by their ``spread_by`` column and the lookup is repeated once for each part.
    """
    if estimate_size_bytes(lookup) <= broadcast_bytes:
        return rows.join(F.broadcast(lookup), list(keys), how)
    salted = rows.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(SALT_BUCKETS)))
    repeated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    return salted.join(repeated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def is_hot_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """True for the keys that have many ``rows``. This is an estimate, which may only decide how work is shared."""
    key = F.xxhash64(*keys)
    sampled = (
        rows.sample(SAMPLED_SHARE, seed=0)
        .groupBy(key)
        .count()
        .where(F.col("count") >= HOT_ROWS * SAMPLED_SHARE)
    )
    return key.isin(
        [hot for hot, _ in sampled.orderBy(F.desc("count")).take(MOST_HOT_KEYS)]
    )


def join_with_salting(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    is_hot: Column,
    *,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join of two large sides, of which ``other`` has few rows per key.

    Where ``is_hot``, the ``rows`` of a key are split by their ``spread_by`` column, and ``other`` is repeated.
    """
    n_salts = F.when(is_hot, SALT_BUCKETS).otherwise(1)
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), n_salts).cast("int")
    )
    repeated = other.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted.join(repeated, [*keys, "_salt"], how).drop("_salt")


def _join_null_safe(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other = wanted.select(*(F.col(key).alias(f"_other_{key}") for key in keys))
    return rows.join(
        other,
        all_of(F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys),
        how,
    )


def semi_join(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose key occurs in ``wanted``; nulls equal nulls."""
    return _join_null_safe(rows, wanted, keys, "left_semi")


def anti_join(rows: DataFrame, unwanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose key does not occur in ``unwanted``; nulls equal nulls."""
    return _join_null_safe(rows, unwanted, keys, "left_anti")


def split_by_bloom_filter(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """The rows whose key may occur in ``wanted``, and those whose key certainly does not; nulls equal nulls.

    A Bloom filter of bounded size is broadcast, and ``rows`` are not shuffled. ``wanted`` runs twice.
    """
    n_cells = min(wanted.count() // KEYS_PER_CELL + 1, MOST_FILTER_CELLS)
    key = F.xxhash64(*(F.col(name).cast(rows.schema[name].dataType) for name in keys))
    cell = F.pmod(key, F.lit(n_cells))
    places = (
        F.pmod(F.hash(key, F.lit(turn)), F.lit(64)) for turn in range(BITS_PER_KEY)
    )
    each_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places
    )
    bits = reduce(lambda some, more: some.bitwiseOR(more), each_bit)

    cells = wanted.groupBy(cell.alias("_cell")).agg(F.bit_or(bits).alias("_bits"))
    marked = rows.join(F.broadcast(cells), cell == F.col("_cell"), "left")
    may_occur = F.col("_bits").bitwiseAND(bits).eqNullSafe(bits)
    return marked.where(may_occur).drop("_cell", "_bits"), marked.where(
        ~may_occur
    ).drop("_cell", "_bits")
