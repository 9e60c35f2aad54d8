"""Text tokenization using a `tokenizers` vocabulary file.

Most words in a corpus are repeats. If the tokenizer never merges across the space or line feed before a word, texts
are split into chunks at those boundaries, and only chunks missing from the worker's cache are passed to the library.
The token ids are the same as when encoding the whole text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from skyledger.llm.arrays import (
    to_binary_array,
    get_byte_buffers,
    expand_ranges,
    lengths_to_offsets,
)

# Token ids are serialized into binary columns with this dtype.
TOKEN_ID = np.dtype("<u4")
# Recommended slice size for encoding texts: each slice costs one scan of the chunk cache.
ENCODE_BYTES = 4 << 20

_MEMORY_BYTES = 48 << 20
_CHUNKS_PER_CALL = 1024
# UTF-8 lead bytes of ASCII control characters, the space, and all other Unicode whitespace.
_WHITESPACE_LEADS = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
# The published split pattern for BPE vocabularies with end-of-word markers; its matches never contain whitespace.
_WORD_END_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Encoder]:
    """Broadcast a vocabulary file and return a function that tasks call to get their worker's cached encoder."""
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    return lambda: _get_worker_encoder(definition.value)


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> Encoder:
    # Spark allocates one core per task; by default the library would start a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _can_split_before_words(definition: dict) -> bool:
    """Return whether this is one of the two tokenizer types for which splitting before a word is known to be safe."""
    normalizer = definition["normalizer"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    if definition["model"].get("dropout") or any(
        " " in t["content"] or t["lstrip"] or t["rstrip"] for t in added_tokens
    ):
        return False
    if pre_tokenizer.get("type") == "ByteLevel":
        return (
            normalizer is None
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
    first_step, *other_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    normalizer_steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    return (
        first_step
        == {
            "type": "Split",
            "pattern": {"Regex": _WORD_END_SPLIT},
            "behavior": "Removed",
            "invert": True,
        }
        and all(step["type"] == "ByteLevel" for step in other_steps)
        and all(step in _WORDWISE_NORMALIZERS for step in normalizer_steps)
    )


class Encoder:
    """A tokenizer with a size-bounded cache of encoded chunks."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._starts_word = np.full(256, _can_split_before_words(config))
        special_lead_bytes = [
            token["content"].encode()[0] for token in config["added_tokens"]
        ]
        self._starts_word[_WHITESPACE_LEADS + special_lead_bytes] = False
        self._chunks = pa.array([], pa.binary())
        self._offsets = np.zeros(1, np.int32)
        self._ids = np.zeros(
            0, np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, with `end_id` after each text, and the per-text offsets."""
        data, offsets = get_byte_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        is_boundary[separators[self._starts_word[data[separators + 1]]]] = True
        is_boundary[offsets - 1] = (
            False  # Don't split at a text's last byte: the next byte belongs to the next text.
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        chunks = to_binary_array(data, boundaries).dictionary_encode()
        slots = self._slots_of(chunks.dictionary)
        codes = chunks.indices.to_numpy()
        starts = self._offsets[slots][codes]
        lengths = (self._offsets[slots + 1] - self._offsets[slots])[codes]
        token_offsets = lengths_to_offsets(lengths)[
            np.searchsorted(boundaries, offsets)
        ]
        ids = np.insert(
            self._ids[expand_ranges(starts, lengths)].astype(TOKEN_ID),
            token_offsets[1:],
            end_id,
        )
        return ids, token_offsets + np.arange(len(token_offsets))

    def _slots_of(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache slot of each chunk, encoding and caching any misses. `chunks` must be distinct."""
        if (
            self._chunks.nbytes + self._ids.nbytes + self._offsets.nbytes
            > _MEMORY_BYTES
        ):
            # Evict the newer half of the cache, since frequent chunks tend to be seen early.
            n_retained = len(self._chunks) // 2
            self._chunks, self._offsets = (
                self._chunks[:n_retained],
                self._offsets[: n_retained + 1],
            )
            self._ids = self._ids[: self._offsets[-1]]
        chunk_indices = (
            pc.index_in(self._chunks, value_set=chunks).fill_null(-1).to_numpy()
        )
        slots = np.full(len(chunks), -1)
        hit_slots = np.flatnonzero(chunk_indices >= 0)
        slots[chunk_indices[hit_slots]] = hit_slots
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._chunks) + np.arange(len(misses))
        self._remember(chunks.take(misses))
        return slots

    def _remember(self, chunks: pa.Array) -> None:
        ids, lengths = [self._ids], []
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            strings = (
                chunks.slice(start, _CHUNKS_PER_CALL)
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = [
                enc.ids
                for enc in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            lengths += map(len, encoded)
            ids.append(np.fromiter(chain.from_iterable(encoded), self._ids.dtype))
        self._chunks, self._ids, self._offsets = (
            pa.concat_arrays([self._chunks, chunks]),
            np.concatenate(ids),
            np.concatenate(
                [self._offsets, self._offsets[-1] + np.cumsum(lengths, dtype=np.int32)]
            ),
        )
