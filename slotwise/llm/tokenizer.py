"""Byte-level BPE tokenization with a pretrained vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from slotwise.llm.arrays import to_list_array, lengths_to_offsets
from slotwise.llm.words import WHITESPACE, chunks

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# GPT-2-style pre-tokenization pattern, applied before the BPE merges.
SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
# Merging takes quadratic time, so longer runs without a space are encoded in parts. Decoding is still lossless.
MAX_RUN_LENGTH = 10_000
CHUNK_BYTES = 8 << 20

# The lead bytes of all Unicode whitespace characters, and a sentinel byte that never occurs in UTF-8.
_WHITE_SPACE_LEAD_BYTES = WHITESPACE + b"\xc2\xe1\xe2\xe3"
_END_OF_TEXT = b"\xff"


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a ``.tiktoken`` rank file. The end-of-text token takes the id after the highest rank."""

    name: str
    ranks: bytes
    end_of_text: int

    @classmethod
    def load(cls, path: str | Path | None = None) -> Vocabulary:
        """Load a local rank file, by default from ``TOKENIZER_DIR``. The file is only needed on the driver."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        ranks = path.read_bytes()
        return cls(path.name, ranks, max(map(int, ranks.split()[1::2])) + 1)

    @property
    def id_type(self) -> str:
        return "<u2" if self.end_of_text < 1 << 16 else "<u4"

    def token_ranks(self) -> dict[bytes, int]:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.ranks.splitlines())
        }

    def encoding(self) -> tiktoken.Encoding:
        ranks = self.token_ranks()
        return tiktoken.Encoding(
            self.name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )


class Tokenizer:
    """Encodes valid UTF-8 texts as token ids, ending each with an end-of-text token that no input can produce.

    The split pattern always splits before the last space preceding a word. Texts are therefore split there
    into *runs*, and only a chunk's distinct runs, a small fraction of the total, are passed to the encoder.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._encode = partial(
            vocabulary.encoding().encode_to_numpy, disallowed_special=()
        )
        ranks = vocabulary.token_ranks()
        self._token_bytes = np.zeros(vocabulary.end_of_text, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def tokenize(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield each text's token ids, serialized as bytes."""
        for rows in chunks(texts, CHUNK_BYTES):
            runs = _split_runs(
                _END_OF_TEXT.join([*texts[rows].to_pylist(), b""])
            ).dictionary_encode()
            ids = self._ids_of(runs.dictionary).take(runs.indices).flatten().to_numpy()
            ends = np.flatnonzero(ids == self._vocabulary.end_of_text) + 1
            yield from (
                text_tokens.tobytes() for text_tokens in np.split(ids, ends[:-1])
            )

    def _ids_of(self, runs: pa.Array) -> pa.ListArray:
        """Encode each run. Runs starting with a space and a word are encoded in one call, then split by byte offset."""
        sizes = pc.binary_length(runs).to_numpy()
        offsets = lengths_to_offsets(sizes)
        precedes_word = _is_space_before_word(
            runs.buffers()[2][: offsets[-1]].to_pybytes() + _END_OF_TEXT
        )
        is_batchable = (
            precedes_word[offsets[:-1]] & (sizes > 1) & (sizes <= MAX_RUN_LENGTH)
        )
        batched_ids = self._encode(
            b"".join(runs.filter(is_batchable).to_pylist()).decode()
        )
        n_ids = np.diff(
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[batched_ids]),
                lengths_to_offsets(sizes[is_batchable]),
            )
        )

        unbatched_ids = [
            self._ids_alone(run) for run in runs.filter(~is_batchable).to_pylist()
        ]
        ids = np.concatenate([batched_ids, *unbatched_ids]).astype(
            self._vocabulary.id_type
        )
        indices = (
            np.where(
                is_batchable,
                np.cumsum(is_batchable),
                len(n_ids) + np.cumsum(~is_batchable),
            )
            - 1
        )
        return to_list_array(ids, np.append(n_ids, list(map(len, unbatched_ids)))).take(
            indices
        )

    def _ids_alone(self, run: bytes) -> np.ndarray:
        if run == _END_OF_TEXT:
            return np.array([self._vocabulary.end_of_text], np.uint32)
        text = run.decode()
        return np.concatenate(
            [
                self._encode(text[start : start + MAX_RUN_LENGTH])
                for start in range(0, len(text), MAX_RUN_LENGTH)
            ]
        )


def _is_space_before_word(data: bytes) -> np.ndarray:
    """Return a mask over all bytes but the last, marking spaces followed by a byte that cannot start whitespace."""
    codes = np.frombuffer(data, np.uint8)
    is_non_whitespace = np.frombuffer(
        data.translate(
            bytes(
                code not in _WHITE_SPACE_LEAD_BYTES + _END_OF_TEXT
                for code in range(256)
            )
        ),
        bool,
    )
    return (codes[:-1] == ord(" ")) & is_non_whitespace[1:]


def _split_runs(data: bytes) -> pa.Array:
    is_end = np.frombuffer(data, np.uint8) == ord(_END_OF_TEXT)
    starts = np.flatnonzero(
        np.append(_is_space_before_word(data), False) | is_end | np.roll(is_end, 1)
    )
    buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
