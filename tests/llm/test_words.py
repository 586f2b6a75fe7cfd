import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from slotwise.llm.components import connected_components, find_local_roots
from slotwise.llm.words import NON_ALPHANUMERIC, WordSpans
from tests.compare import assert_same_rows
from tests.llm.corpus import make_df, tokenize


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aB1 \n\x0b\x1c-é\x00", max_size=40), max_size=5), st.booleans()
)
def test_word_spans_match_regex_tokenizer_and_hash_without_collisions(
    texts, alphanumeric
):
    span_options = {"separators": NON_ALPHANUMERIC} if alphanumeric else {}
    regex_options = (
        {"pattern": r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"} if alphanumeric else {}
    )
    spans = WordSpans.of([text.encode() for text in texts], lower=True, **span_options)
    expected = [tokenize(text, lower=True, **regex_options) for text in texts]

    words = [
        word.decode()
        for word in spans.spellings(np.arange(len(spans.starts))).to_pylist()
    ]
    assert words == [word for tokens in expected for word in tokens]
    assert spans.counts.tolist() == list(map(len, expected))
    assert (
        len(set(words))
        == len(set(spans.hashes()))
        == len(set(zip(words, spans.hashes())))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = [
        b"a" * position + b"b" + b"a" * (40 - position) for position in range(41)
    ]
    assert len(set(WordSpans.of(variants).hashes())) == len(variants)


def test_connected_components_handles_long_chain_star_and_self_loops(spark):
    chain = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (900, 900),
        (100, 500),
    ]
    expected = [
        *((node, 0) for node in chain),
        *((node, 100) for node in [500, *range(100, 400)]),
    ]
    assert_same_rows(
        connected_components(make_df(spark, edges, "a long, b long")), expected
    )
    roots = find_local_roots(1000, *np.array(edges).T)
    assert all(roots[node] == root for node, root in [*expected, (900, 900)])
