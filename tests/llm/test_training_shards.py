import random
import zlib
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotwise.llm import training_shards
from slotwise.llm.feistel import FeistelPermutation
from slotwise.llm.tokenizer import Tokenizer, Vocabulary
from slotwise.llm.training_shards import (
    to_arrow_uri,
    read_layout,
    read_sequences,
    write_training_shards,
)
from tests.compare import collect_rows
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
)

SMALL_SHARD_OPTIONS = {"sequence_length": 64, "sequences_per_shard": 300}


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def encoding(vocabulary):
    return vocabulary.encoding()


def decode_shards(folder, encoding):
    """Reconstruct the original texts by reversing the shuffle and sequence packing, using only the output folder."""
    layout = read_layout(folder)
    tokens = np.array(list(read_sequences(folder)))[
        layout.slots_of(np.arange(layout.n_sequences))
    ].ravel()
    assert (tokens[layout.n_tokens :] == layout.end_of_text).all()
    doc_ends = np.flatnonzero(tokens[: layout.n_tokens] == layout.end_of_text)
    return [
        encoding.decode(tokens[start:end].tolist())
        for start, end in zip([0, *(doc_ends + 1)], doc_ends)
    ]


def read_files(folder):
    return {path.name: path.read_bytes() for path in Path(folder).iterdir()}


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective(n):
    permutation = FeistelPermutation(n, "key")
    indices = np.arange(n)
    assert sorted(permutation.apply(indices)) == list(indices)
    assert permutation.invert(permutation.apply(indices)).tolist() == indices.tolist()


def test_permutation_is_pseudorandom_depends_on_key_and_supports_large_domains():
    indices = np.arange(5000)
    shuffled_a, shuffled_b = (
        FeistelPermutation(5000, key).apply(indices) for key in "ab"
    )
    assert (
        np.abs(
            np.corrcoef([indices, shuffled_a, shuffled_b, np.roll(shuffled_a, 1)])
            - np.eye(4)
        ).max()
        < 0.05
    )
    large_permutation = FeistelPermutation(10**15 + 7, "key")
    assert (
        large_permutation.invert(large_permutation.apply(indices)).tolist()
        == indices.tolist()
    )


def test_per_word_tokenization_matches_full_text_encoding(vocabulary, encoding):
    tokenizer = Tokenizer(vocabulary)

    @settings(deadline=None, database=None, max_examples=400)
    @given(
        st.lists(
            st.text("ab s'1.\n\t\x1c\x85\xa0\u2003\u3000é中“", max_size=30), max_size=4
        )
    )
    def assert_token_ids_match(texts):
        tokenized = tokenizer.tokenize(pa.array(texts, pa.binary()))
        token_ids = [
            np.frombuffer(buffer, vocabulary.id_type).tolist() for buffer in tokenized
        ]
        assert token_ids == [
            [*encoding.encode_ordinary(text), vocabulary.end_of_text] for text in texts
        ]

    assert_token_ids_match()


def test_shards_round_trip_all_texts_and_match_index(
    spark, tmp_path, vocabulary, encoding, monkeypatch
):
    monkeypatch.setattr(training_shards, "BLOCK_BYTES", 700)
    rng = random.Random(7)
    rows = [
        (doc_id, " ".join(generate_words(rng, rng.randint(1, 60))))
        for doc_id in range(100)
    ]
    rows += [(100, "<|endoftext|>"), *make_edge_case_rows()]
    folder = str(tmp_path / "shards")
    docs_df = with_conflicting_columns(make_df(spark, rows), "row", "slot", "file")
    index = sorted(
        write_training_shards(
            docs_df, folder, vocabulary, key="k", **SMALL_SHARD_OPTIONS
        ).collect()
    )

    assert decode_shards(folder, encoding) == [text or "" for _, text in rows]
    assert (
        [row.slot for row in index]
        == list(range(len(index)))
        != [row.sequence for row in index]
    )
    files = read_files(folder)
    sequences = list(read_sequences(folder))
    doc_offset = 0
    for row in sorted(index, key=lambda row: row.sequence):
        assert (
            zlib.crc32(files[Path(row.path).name][row.byte_offset :][:128]) == row.crc32
        )
        is_doc_end = sequences[row.slot][: row.n_tokens] == vocabulary.end_of_text
        assert row.doc_ids == [
            doc_id
            for doc_id, _ in rows[doc_offset : doc_offset + 1 + is_doc_end[:-1].sum()]
        ]
        doc_offset += is_doc_end.sum()
    for slot in (1, 299, 300, len(index) - 1):
        assert np.array_equal(
            list(islice(read_sequences(folder, slot), 3)), sequences[slot : slot + 3]
        )
    with pytest.raises(FileExistsError):
        write_training_shards(docs_df, folder, vocabulary, key="other")


def test_preserves_stored_order_and_phases_regardless_of_partitioning(
    spark, tmp_path, vocabulary, encoding
):
    rows = [(doc_id, f"text {doc_id} " * doc_id) for doc_id in range(150)]
    make_df(spark, rows).repartitionByRange(5, "doc_id").sortWithinPartitions(
        "doc_id"
    ).write.parquet(f"{tmp_path}/in")
    stored_df = spark.read.parquet(f"{tmp_path}/in")
    for name, docs_df in (("many", stored_df), ("one", stored_df.coalesce(1))):
        index_df = write_training_shards(
            docs_df,
            f"{tmp_path}/{name}",
            vocabulary,
            key="k",
            n_phases=4,
            **SMALL_SHARD_OPTIONS,
        )
    assert read_files(tmp_path / "many") == read_files(tmp_path / "one")
    assert decode_shards(f"{tmp_path}/one", encoding) == [text for _, text in rows]
    phase_length = -(-index_df.count() // 4)
    assert all(
        row.slot // phase_length == row.sequence // phase_length
        for row in index_df.collect()
    )


@pytest.mark.parametrize(
    ("folder", "uri"),
    [
        ("s3a://bucket/run 1", "s3://bucket/run%201"),
        ("hdfs://host:8020/100%/a?b", "hdfs://host:8020/100%25/a%3Fb"),
        ("hdfs:///shards", "hdfs:///shards"),
        ("file:/shards#2", "file:///shards%232"),
        ("/data/a:b", "file:///data/a%3Ab"),
    ],
)
def test_converts_spark_paths_to_arrow_uris(folder, uri):
    assert to_arrow_uri(folder) == uri


def test_writes_shards_to_path_with_special_characters(
    spark, tmp_path, vocabulary, encoding
):
    folder = tmp_path / "run #1 é%20"
    write_training_shards(
        make_df(spark, [(1, "some text")]), f"file:{folder}", vocabulary, key="k"
    )
    assert sorted(read_files(folder)) == ["manifest.json", "shard-00000000.bin"]
    assert decode_shards(str(folder), encoding) == ["some text"]


def test_empty_input_writes_no_sequences(spark, tmp_path, vocabulary):
    assert (
        collect_rows(
            write_training_shards(
                make_df(spark, []), str(tmp_path), vocabulary, key="k"
            )
        )
        == []
    )
    assert list(read_sequences(str(tmp_path))) == []
