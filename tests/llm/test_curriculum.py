import random
from collections import Counter

import numpy as np
import pytest

from slotwise.llm.curriculum import mix_sources, plan_curriculum
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    with_conflicting_columns,
    tokenize,
)

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
IN_TURN = [(4, 6), (2, 2), (2, 0)]


def reference_allocation(sizes, weights):
    """Allocate by weight, capping sources at three epochs and redistributing the excess until none exceeds its cap."""
    targets = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in targets
        }
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                name: 3.0 * sizes[name]
                for name in uncapped
                if shares[name] > 3 * sizes[name]
            }
        ):
            return targets | shares
        targets |= newly_capped


def test_plan_is_deterministic_and_follows_weights_up_to_three_epochs(spark):
    rng = random.Random(6)
    n_documents = {"": 3, "B": 300, "a": 40, "a1": 30, "é": 13, "￿": 50, "🙂": 1}
    sources = [name for name, n in n_documents.items() for _ in range(n)]
    rows = [
        (doc_id, "w " * rng.randint(1, 300), name)
        for doc_id, name in enumerate(sources)
    ]
    rows += [(900, None, "blank"), *((*row, None) for row in make_edge_case_rows())]
    sizes = Counter()
    for _, text, name in rows:
        sizes[name] += len(tokenize(text))
    targets = reference_allocation(
        sizes, dict(zip([*sorted(sizes.keys() - {None}), None], [5, 2, 1] * 3))
    )

    documents = with_conflicting_columns(
        make_df(spark, rows, SOURCE_DOCUMENT_SCHEMA), "size", "stretch", "document"
    )
    plan = plan_curriculum(documents, IN_TURN).collect()
    expected = [
        (doc_id, len(tokenize(text)), sizes[name], targets[name])
        for doc_id, text, name in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.size, row.source_size, row.target) for row in plan], expected
    )
    for name, target in targets.items():
        source_rows = [row for row in plan if row.source == name]
        assert (
            abs(sum(row.size * len(row.positions) for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        repeat_counts = [len(row.positions) for row in source_rows if row.size] or [0]
        assert max(repeat_counts) <= min(3, min(repeat_counts) + 1)
    assert_same_rows(plan_curriculum(documents.repartition(3), IN_TURN), plan)


def test_mix_follows_each_schedule_throughout_training(spark):
    schedules = {"rising": (0, 1, 4), "falling": (3, 1, 0), None: (1, 0, 1)}
    rows = [
        (doc_id, "w " * 10, [*schedules, "unlisted"][doc_id % 4])
        for doc_id in range(1200)
    ]
    documents = with_conflicting_columns(
        make_df(spark, rows, SOURCE_DOCUMENT_SCHEMA), "position", "target"
    )
    mixed = mix_sources(documents, schedules)
    source_order = [row[2] for row in collect_rows(mixed)]
    assert (
        mixed.schema == documents.schema
        and "unlisted" not in source_order
        and abs(len(source_order) - 1200) <= 2
    )

    progress = np.linspace(0, 1, 10_001)
    cumulative_weights = {
        name: np.interp(progress, [0, 0.5, 1], weights).cumsum()
        for name, weights in schedules.items()
    }
    total = sum(cumulative_weights.values())
    for name in schedules:
        expected = np.interp(
            np.arange(1, len(source_order) + 1),
            total * 1200 / total[-1],
            cumulative_weights[name] * 1200 / total[-1],
        )
        assert (
            np.abs(
                np.cumsum([source == name for source in source_order]) - expected
            ).max()
            < 2
        )


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    assert (
        collect_rows(mix_sources(make_df(spark, rows, SOURCE_DOCUMENT_SCHEMA), IN_TURN))
        == []
    )


@pytest.mark.parametrize("schedules", [[], [(1,)], [(1, 2), (1, 2, 3)], {"a": (1, -1)}])
def test_rejects_malformed_schedules(spark, schedules):
    with pytest.raises(ValueError):
        plan_curriculum(make_df(spark, [], SOURCE_DOCUMENT_SCHEMA), schedules)
