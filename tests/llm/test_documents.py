import pytest
from pyspark.sql import functions as F

from slotwise.llm import documents as joining
from slotwise.llm.documents import document_key, join_document_results
from slotwise.storage.scratch import stash
from tests.compare import assert_same_rows
from tests.llm.corpus import make_df, with_conflicting_columns

FLAGGED_ROWS = [
    (None, "mark"),
    (None, "mark"),
    (1, "mark"),
    (2, None),
    *((n, f"mark {n}") for n in range(10, 60)),
]
UNFLAGGED_ROWS = [
    (None, "other"),
    (None, None),
    (1, "other"),
    (2, ""),
    *((n, f"text {n}") for n in range(50, 400)),
]


def make_findings(spark, rows):
    return stash(
        make_df(spark, rows)
        .select(*document_key(), F.lit("note").alias("note"))
        .distinct()
    )


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"BROADCAST_BYTES": -1},
        {"BROADCAST_BYTES": -1, "MOST_CELLS": 3},
        {"BROADCAST_BYTES": -1, "MOST_CELLS": 1},
    ],
    ids=["broadcast", "filter", "crowded filter", "shuffle"],
)
def test_all_join_strategies_match_same_documents(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(joining, name, value)
    documents, flagged, unflagged = (
        with_conflicting_columns(
            make_df(spark, rows, "doc_id int, text string"), "cell", "Bits", "text_hash"
        )
        for rows in (FLAGGED_ROWS + UNFLAGGED_ROWS, FLAGGED_ROWS, UNFLAGGED_ROWS)
    )
    findings = make_findings(spark, FLAGGED_ROWS)

    joined = join_document_results(documents, findings, "found")
    assert joined.columns == [*documents.columns, "found"]
    expected = [
        *((*row, "note") for row in FLAGGED_ROWS),
        *((*row, None) for row in UNFLAGGED_ROWS),
    ]
    assert_same_rows(joined.select("doc_id", "text", "found.note"), expected)
    assert_same_rows(
        join_document_results(documents, findings, "found", "inner").drop("found"),
        flagged,
    )
    assert_same_rows(
        join_document_results(documents, findings, "found", "left_semi"), flagged
    )
    assert_same_rows(
        join_document_results(documents, findings, "found", "left_anti"), unflagged
    )


def test_prefilter_excludes_most_unmatched_documents_from_shuffle(spark):
    n_cells = len(FLAGGED_ROWS) // joining.USUAL_LOAD
    candidates, non_candidates = joining._prefilter_documents(
        make_df(spark, UNFLAGGED_ROWS), make_findings(spark, FLAGGED_ROWS), n_cells
    )
    assert candidates.count() < len(UNFLAGGED_ROWS) / 20
    assert candidates.count() + non_candidates.count() == len(UNFLAGGED_ROWS)
