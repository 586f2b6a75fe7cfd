import random

import pytest

import corpus_pipeline
from slotwise.llm.tokenizer import Vocabulary
from slotwise.storage.scratch import stash
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
)
from tests.llm.test_training_shards import decode_shards

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
JUNK = range(100, 130)
COPIES = range(200, 210)
LEAKS = range(300, 303)


def write_tables(spark, folder, texts, labels, benchmark_items):
    rows = [
        (*row, None, ["a", "b", None][n % 3], len(row[1]) if row[1] else None)
        for n, row in enumerate(texts)
    ]
    documents = with_conflicting_columns(
        make_df(spark, rows, DOCUMENT_SCHEMA),
        "score",
        "verdict",
        "size",
        "position",
        "hit_words",
        "row",
    )
    documents.write.parquet(f"{folder}/documents.parquet")
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    make_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return documents


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path, monkeypatch):
    rng = random.Random(14)
    clean = [
        (doc_id, " ".join(generate_words(rng, rng.randint(100, 200))))
        for doc_id in range(90)
    ]
    benchmark_text = " ".join(generate_words(rng, 20))
    texts = clean + [(doc_id, " | ".join(generate_words(rng, 80))) for doc_id in JUNK]
    texts += [
        (doc_id, clean[doc_id % 3][1] + " more" * (doc_id % 2)) for doc_id in COPIES
    ]
    texts += [
        (doc_id, " ".join([*generate_words(rng, 100), benchmark_text]))
        for doc_id in LEAKS
    ] + make_edge_case_rows()
    labels = [
        (doc_id, int(doc_id not in JUNK))
        for doc_id, _ in texts[:120:2] + make_edge_case_rows()
    ] + [(5, None)]
    documents = write_tables(
        spark, tmp_path, texts, labels, [(1, benchmark_text), (None, None)]
    )

    stage_outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "stash",
        lambda df: stage_outputs.append(stash(df)) or stage_outputs[-1],
    )
    index = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(output.columns == documents.columns for output in stage_outputs[:-1])

    filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids = (
        [row[0] for row in collect_rows(output)] for output in stage_outputs[:-1]
    )
    regular_ids = set(range(1000))
    assert regular_ids & set(filtered_ids) == {*range(90), *COPIES, *LEAKS}
    assert regular_ids & set(deduplicated_ids) == {*range(90), *LEAKS} and (
        filtered_ids.count(10_007),
        deduplicated_ids.count(10_007),
    ) == (2, 1)
    assert set(deduplicated_ids) - set(decontaminated_ids) == set(LEAKS)
    assert set(mixed_ids) < set(decontaminated_ids) and len(mixed_ids) > len(
        set(mixed_ids)
    )
    decoded_texts = decode_shards(
        index[0].path.rpartition("/")[0], Vocabulary.load().encoding()
    )
    assert_same_rows(
        stage_outputs[3].select("text"), [(text,) for text in decoded_texts]
    )


@pytest.mark.parametrize(
    "texts", [[], [(None, None), (1, "")]], ids=["no rows", "no words"]
)
def test_corpus_without_words_produces_no_sequences(spark, tmp_path, texts):
    write_tables(spark, tmp_path, texts, [], [])
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
