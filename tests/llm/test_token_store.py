import json
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm import tokens
from skyledger.llm.token_store import TokenStore
from skyledger.llm.tokens import TOKEN_ID, Encoder, vocabulary_path
from skyledger.llm.wavelet import BLOCK_BITS, Shard, write_shard
from tests.helpers import collect_multiset, collect_by_key, frame
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text

# Synthetic fragments where splitting a text into chunks could change its tokenization.
FRAGMENTS = [
    *"  \n\n\t\r\x0b\x1c\x85\xa0  　﻿́aZé7.'<Σ漢😀",
    "'s",
    "ll",
    "<|endoftext|>",
    "word",
]


@pytest.mark.parametrize(
    ("name", "change"),
    [
        ("byte_bpe_50k.json", {}),
        ("word_bpe_49k.json", {}),
        (
            "byte_bpe_50k.json",
            {"normalizer": {"type": "Strip", "strip_left": True, "strip_right": True}},
        ),
    ],
)
def test_cached_chunk_encoding_matches_full_text_encoding(name, change, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 20_000)
    tokenizer_json = json.dumps(
        json.loads(Path(vocabulary_path(name)).read_text(encoding="utf-8")) | change
    )
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = Random(1)
    for _ in range(8):
        texts = [
            *filter(None, EDGE_CASE_TEXTS),
            *["".join(rng.choices(FRAGMENTS, k=n % 25)) for n in range(1000)],
        ]
        ids, offsets = encoder.encode(pa.array(texts), 70_000)
        expected = [
            [*encoding.ids, 70_000]
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize(
    ("size", "alphabet"),
    [(1, 1), (300, 2), (5000, 256), (BLOCK_BITS, 257), (150_001, 100_000)],
)
def test_shard_queries_match_uncompressed_tokens(size, alphabet):
    rng = np.random.default_rng(size)
    ids = (7 * rng.integers(0, alphabet, size)).astype(TOKEN_ID)
    write_shard(
        sink := pa.BufferOutputStream(), ids, pa.array([1]), np.array([0, size])
    )
    shard = Shard(pa.BufferReader(sink.getvalue()))
    positions = np.append(rng.integers(0, size, 50), [0, size - 1])
    assert (shard.tokens() == ids).all() and (
        shard.access(positions) == ids[positions]
    ).all()
    for token in (ids[0], ids[-1], 3):
        assert (
            shard.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert shard.count(token, size // 3, size) == np.count_nonzero(
            ids[size // 3 :] == token
        )


def test_store_orders_documents_and_supports_token_lookups(
    spark, tmp_path, many_partitions
):
    rng = Random(1)
    vocab_path = vocabulary_path("byte_bpe_50k.json")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 120_000),
        *[generate_text(rng, 50) for _ in range(60)],
    ]
    rows = [(None, "no id"), (-1, "twice"), (-1, "twice"), *enumerate(texts)]
    tokenizer = Tokenizer.from_file(vocab_path)
    corpus, expected_docs = [], Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected_docs[
            doc_id, len(corpus), len(ids), np.array(ids, TOKEN_ID).tobytes()
        ] += 1
        corpus += [(token, doc_id, offset) for offset, token in enumerate(ids)]

    docs_df = documents(spark, rng.sample(rows, len(rows))).withColumn(
        "start", F.lit("mine")
    )
    store = TokenStore.write(docs_df, str(tmp_path), vocab_path, end_id=2)
    assert (
        collect_multiset(store.documents()) == expected_docs
        and store.manifest().count() > 4
    )
    assert sum(
        file.stat().st_size for file in (tmp_path / "shards").iterdir()
    ) < 1.25 * len(corpus)

    counts = Counter(token for token, *_ in corpus)
    target_token = corpus[-5][0]
    expected_counts = {token: counts[token] for token in (2, target_token, 49_999)}
    assert (
        collect_by_key(store.count(list(expected_counts)), "token_id", "n_occurrences")
        == expected_counts
    )
    expected_occurrences = {
        pos: tuple(location)
        for pos, (token, *location) in enumerate(corpus)
        if token == target_token
    }
    assert (
        collect_by_key(store.occurrences(target_token), "position", "doc_id", "offset")
        == expected_occurrences
    )
    positions = [0, 0, len(corpus) - 1, *rng.sample(range(len(corpus)), 40)]
    positions_df = frame(
        spark, "position long", *[(pos,) for pos in (*positions, None, -1, len(corpus))]
    )
    assert collect_by_key(store.tokens_at(positions_df), "position", "token_id") == {
        pos: corpus[pos][0] for pos in positions
    }


def test_empty_store_round_trips_and_rejects_overwrite(spark, tmp_path):
    write_args = (
        documents(spark, []),
        str(tmp_path),
        vocabulary_path("byte_bpe_50k.json"),
    )
    assert TokenStore.write(*write_args, end_id=2).documents().isEmpty()
    with pytest.raises(FileExistsError):
        TokenStore.write(*write_args, end_id=2)
