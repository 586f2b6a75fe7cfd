"""Queries that run each corpus operator with its standard settings on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.curriculum import plan_curriculum
from slotwise.llm.decontamination import mark_contamination
from slotwise.llm.language_model import score_texts, train_language_model
from slotwise.llm.main_text import extract_main_text
from slotwise.llm.quality import QualityModel, score_quality, train_quality_model
from slotwise.llm.repeated_passages import remove_repeated_passages
from slotwise.llm.similarity_join import similarity_join
from slotwise.llm.tokenizer import Vocabulary
from slotwise.llm.top_k import top_inner_products
from slotwise.llm.toxicity import score_toxicity, train_toxicity_model
from slotwise.llm.training_shards import write_training_shards
from slotwise.storage.scratch import new_scratch_path, stash

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
# Weights at the start, middle and end of training, assigned to sources round-robin. They average 5, 2 and 1:
# the mix starts out diverse and shifts towards the higher-weighted sources.
SCHEDULES = ((4.0, 4.5, 7.0), (2.0, 2.0, 2.0), (1.5, 1.0, 0.5))
SHUFFLE_KEY = "epoch-0"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether each document is in the held-out fold. Documents with a null id belong to no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _load_training_labels(
    spark: SparkSession, folder: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        table(spark, folder, "labels")
        .where(~held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out,
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def fit_quality_model(documents: DataFrame, folder: str) -> QualityModel:
    """Train on the folder's quality labels with a 25% holdout, using ``n_chars`` as the only metadata feature."""
    labels = _load_training_labels(
        documents.sparkSession, folder, "quality", in_fold(2, 4)
    )
    return train_quality_model(documents, labels, metadata=["n_chars"])


def write_scratch_shards(documents: DataFrame, n_phases: int = 1) -> DataFrame:
    """Write the documents as training shards to a new folder in the shared scratch space, and return their index."""
    folder = new_scratch_path(documents.sparkSession, "shards")
    return write_training_shards(
        documents, folder, Vocabulary.load(), key=SHUFFLE_KEY, n_phases=n_phases
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and whether its label was held out."""
    documents = table(spark, folder, "documents")
    return _select_predictions(
        score_quality(documents, fit_quality_model(documents, folder)),
        in_fold(2, 4),
        QUALITY_THRESHOLD,
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic and whether its label was in the 20% holdout."""
    documents = table(spark, folder, "documents")
    held_out = in_fold(0, 5)
    model = train_toxicity_model(
        documents, _load_training_labels(spark, folder, "toxic", held_out)
    )
    return _select_predictions(
        score_toxicity(documents, model), held_out, TOXICITY_THRESHOLD
    )


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a language model and a unigram baseline fitted on an 80% split."""
    documents = table(spark, folder, "documents")
    held_out = in_fold(1, 5)
    model = train_language_model(documents.where(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    base_score = F.col("unigram_score").alias("base_score")
    scored = score_texts(documents, model)
    return scored.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, base_score, "score"
    )


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as shuffled token sequences and return the sequence index."""
    return write_scratch_shards(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count and curriculum positions, ordered by first position."""
    plan = plan_curriculum(table(spark, folder, "documents"), SCHEDULES)
    n_sampled_words = (F.col("size") * F.size("positions")).alias("taken")
    # Materialise before sorting, since range partitioning would recompute the input just to sample it.
    summary = stash(
        plan.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            n_sampled_words,
            "source",
            "positions",
        )
    )
    return summary.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and link count."""
    return similarity_join(table(spark, folder, "documents"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words removed as duplicates of earlier documents, and a hash of the rest."""
    normalised_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")),
            r"[\x09-\x0D][\x09-\x0D ]*| [\x09-\x0D ]+",
            " ",
        )
    )
    deduplicated = remove_repeated_passages(table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words that overlap the benchmark, and a hash of the matching item ids."""
    marked = mark_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )
    return marked.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(table(spark, folder, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for each vector whose id is divisible by 100."""
    vectors = table(spark, folder, "embeddings")
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))
