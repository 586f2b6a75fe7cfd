"""Join labels and per-document results to documents whose ids may be null or duplicated."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.operators.joins import BROADCAST_BYTES, estimate_size_bytes

# Bloom filter with 64-bit cells. The false positive rate is 1/200 at the usual load (keys per cell), 1/3 at the highest.
MOST_CELLS = 1 << 21
FILTER_BITS_PER_KEY = 4
USUAL_LOAD, HIGHEST_LOAD = 4, 24


def document_key() -> list[Column]:
    """Return the key columns ``doc_id`` and ``text_hash``. Rows that match on both are duplicates."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column."""
    name = unique_column_name(rows, "fields")
    struct_df = rows.withColumn(name, struct)
    return struct_df.withColumns(
        {field: F.col(name)[field] for field in struct_df.schema[name].dataType.names}
    ).drop(name)


def join_document_results(
    documents: DataFrame, results: DataFrame, name: str, how: str = "left"
) -> DataFrame:
    """Join the materialised ``results`` on :func:`document_key`, adding the matching row as the struct ``name``.

    ``how`` is an inner, left, semi or anti join. Small results are broadcast, so no text is shuffled.
    For larger results, a Bloom filter of bounded size is broadcast and only the texts that pass it are
    shuffled. If the results would saturate the filter, all texts are shuffled. The output is the same in each case.
    """
    result_col = F.col(name)
    struct_df = results.select(F.struct("*").alias(name))
    join_condition = F.col("doc_id").eqNullSafe(result_col["doc_id"]) & (
        F.xxhash64("text") == result_col["text_hash"]
    )
    if estimate_size_bytes(struct_df) <= BROADCAST_BYTES:
        return documents.join(F.broadcast(struct_df), join_condition, how)
    n_results = results.count()
    if n_results > MOST_CELLS * HIGHEST_LOAD:
        return documents.join(struct_df.hint("merge"), join_condition, how)

    candidates, unmatched = _prefilter_documents(
        documents, results, min(n_results // USUAL_LOAD + 1, MOST_CELLS)
    )
    joined = candidates.join(struct_df.hint("merge"), join_condition, how)
    # The optimizer eliminates a join with an empty side: unmatched rows are null-padded, kept or dropped by join type.
    return joined.union(unmatched.join(struct_df.limit(0), join_condition, how))


def _prefilter_documents(
    documents: DataFrame, results: DataFrame, n_cells: int
) -> tuple[DataFrame, DataFrame]:
    """Use a Bloom filter to split documents into those that may match ``results`` and those that cannot."""

    def get_cell_and_mask(key: Column) -> tuple[Column, Column]:
        positions = (
            F.pmod(F.hash(key, F.lit(salt)), F.lit(64))
            for salt in range(FILTER_BITS_PER_KEY)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in positions
        )
        return F.pmod(key, F.lit(n_cells)), reduce(
            lambda acc, bit: acc.bitwiseOR(bit), bits
        )

    cell_name = unique_column_name(documents, "cell")
    bits_name = unique_column_name(documents, "bits")
    cell, mask = get_cell_and_mask(F.xxhash64("doc_id", "text_hash"))
    bloom_filter = results.groupBy(cell.alias(cell_name)).agg(
        F.bit_or(mask).alias(bits_name)
    )

    cell, mask = get_cell_and_mask(F.xxhash64(*document_key()))
    probed = documents.join(F.broadcast(bloom_filter), cell == F.col(cell_name), "left")
    is_candidate = F.col(bits_name).bitwiseAND(mask).eqNullSafe(mask)
    return probed.where(is_candidate).drop(cell_name, bits_name), probed.where(
        ~is_candidate
    ).drop(cell_name, bits_name)


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int,
    inputs: Sequence[Column | str] = ("text",),
) -> DataFrame:
    """Return ``doc_id``, ``label`` and the ``inputs`` of up to ``max_rows`` labelled documents, sampled by id hash.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 and those without a document are
    ignored; conflicting labels resolve to 1. Rows are deduplicated by id.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("label").cast("int").alias("label"))
        .where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        documents.select("doc_id", F.struct(*inputs).alias("inputs"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("inputs").alias("inputs"))
        .select("doc_id", "label", "inputs.*")
    )
