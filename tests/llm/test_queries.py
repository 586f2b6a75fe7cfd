import html
import re
from collections import Counter

import duckdb
import pytest

from slotwise.llm import plain_sql, queries
from tests.compare import assert_same_rows, collect_rows

REFERENCE_SQL = {
    queries.near_duplicate_classes: plain_sql.NEAR_DUPLICATE_CLASSES,
    queries.passages_removed: plain_sql.PASSAGES_REMOVED,
    queries.benchmark_overlap: plain_sql.BENCHMARK_OVERLAP,
    queries.nearest_vectors: plain_sql.NEAREST_VECTORS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_exact_queries_match_reference_sql(spark, small_folder, query):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{small_folder}/{name}.parquet')"
        )
    actual = query(spark, small_folder)
    expected = connection.execute(REFERENCE_SQL[query])
    assert actual.columns == [column[0] for column in expected.description]
    assert_same_rows(actual, expected.fetchall())


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifiers_are_accurate_on_held_out_documents(
    spark, medium_folder, query, label
):
    labels_df = queries.table(spark, medium_folder, "labels")
    held_out_df = (
        query(spark, medium_folder).where("held_out").join(labels_df, "doc_id")
    )
    confusion = Counter(collect_rows(held_out_df.select(label, "predicted")))
    assert (
        confusion[1, 1] > 9 * confusion[1, 0] and confusion[0, 0] > 9 * confusion[0, 1]
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, small_folder
):
    held_out = queries.text_likelihoods(spark, small_folder).where("held_out").collect()
    assert sum(row.base_score < row.score < 0 for row in held_out) > 0.9 * len(held_out)


def test_source_mix_word_count_approximates_corpus_size(spark, small_folder):
    rows = queries.source_mix(spark, small_folder).collect()
    assert sum(row.taken for row in rows) == pytest.approx(
        sum(row.size for row in rows), rel=0.05
    )
    first_positions = [row.positions[0] for row in rows if row.positions]
    assert first_positions == sorted(first_positions) and all(
        row.taken <= 3 * row.size for row in rows
    )


def test_every_document_is_in_a_training_sequence(spark, small_folder):
    doc_ids = {
        doc_id
        for row in queries.training_sequences(spark, small_folder).collect()
        for doc_id in row.doc_ids
    }
    assert doc_ids == {
        row.doc_id for row in queries.table(spark, small_folder, "documents").collect()
    }


def test_page_texts_match_article_element_of_sample_pages(spark, small_folder):
    def extract_article(page):
        blocks = re.split(
            r"</?(?:h1|p|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )
        return text, len(text)

    pages = collect_rows(queries.table(spark, small_folder, "pages"))
    assert_same_rows(
        queries.page_texts(spark, small_folder),
        [(i, url, *extract_article(page)) for i, url, page in pages],
    )
