"""Five-stage pipeline that converts raw documents into shuffled training shards.

Each stage takes the Spark session, the previous stage's output and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.curriculum import mix_sources
from slotwise.llm.decontamination import drop_contaminated
from slotwise.llm.documents import unique_column_name
from slotwise.llm.quality import score_quality
from slotwise.llm.queries import (
    QUALITY_THRESHOLD,
    SCHEDULES,
    fit_quality_model,
    write_scratch_shards,
    table,
)
from slotwise.llm.similarity_join import drop_near_duplicates
from slotwise.storage.scratch import stash

# The last stage shuffles within each phase, so the source weight schedule is preserved during training.
CURRICULUM_PHASES = 8


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on the labels and filter documents by score. Keeps all rows if there are no negative labels."""
    score_col = unique_column_name(docs, "score")
    return (
        score_quality(docs, fit_quality_model(docs, sf_dir), score_col)
        .where(F.col(score_col) >= QUALITY_THRESHOLD)
        .drop(score_col)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group. Rows with no words are always kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, using each document up to three times. Rows with no words are dropped."""
    return mix_sources(docs, SCHEDULES)


def write_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, as shuffled token sequences and return the location of each sequence."""
    return write_scratch_shards(docs, CURRICULUM_PHASES)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("training_shards", write_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output, and return the shard index."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir))
    return docs
