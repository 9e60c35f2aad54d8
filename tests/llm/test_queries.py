"""Test corpus queries against their reference SQL, and the pipeline on cases injected into the input data."""

from collections import Counter
from functools import partial
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skyledger.llm import queries, queries_sql
from skyledger.llm.execution import stage
from skyledger.session import run_in_parallel
from tests.helpers import collect_multiset, collect_by_key
from tests.llm.texts import split_words

PASSAGE_HOLDER, EXACT_COPY, NEAR_COPY, JUNK, UNNAMED = range(1001, 1006)


@pytest.fixture(scope="module")
def inputs(data_root, tmp_path_factory) -> str:
    """Copy the smallest input tables, append synthetic test rows and return the directory path."""
    table_names = ("documents", "labels", "pages", "embeddings")
    tables = {
        name: pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        for name in table_names
    }
    quality_ids = {
        row["doc_id"] for row in tables["labels"].to_pylist() if row["quality"]
    }
    words = [
        word
        for row in tables["documents"].to_pylist()
        if row["doc_id"] in quality_ids
        for word in split_words(row["text"])
    ]
    prefix, passage, suffix, other_prefix, unique_text = (
        " ".join(Random(seed).choices(words, k=90)) for seed in range(5)
    )
    texts = {
        1000: f"{prefix}\n{passage}\n{suffix}",
        PASSAGE_HOLDER: f"{other_prefix}\n{passage}",
        EXACT_COPY: f"{prefix}\n{passage}\n{suffix}",
        NEAR_COPY: f"{prefix} {passage} also {suffix}",
        JUNK: " | ".join(unique_text.split()),
    }
    synthetic_rows = {
        "documents": [
            *[
                {"doc_id": doc_id, "text": text, "lang": "en", "source": "src1"}
                for doc_id, text in texts.items()
            ],
            *[{"doc_id": UNNAMED, "text": unique_text}] * 2,
            {"doc_id": 1010},
        ],
        "pages": [
            *[{"page_id": 1000 + n, "html": "é" * (499 + n % 2)} for n in range(6)],
            {"page_id": 1010},
        ],
        "embeddings": [
            {"vec_id": 1000},
            {"vec_id": 1100, "embedding": [float("nan")] * 64},
        ],
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        synthetic_table = pa.Table.from_pylist(
            synthetic_rows.get(name, []), table.schema
        )
        pq.write_table(
            pa.concat_tables([table, synthetic_table]), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "name", ["jaccard_components", "warc_round_trip", "exact_top_k"]
)
def test_query_matches_reference_sql(spark, inputs, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{inputs}/{table}.parquet'"
            )
        expected = connection.sql(getattr(queries_sql, name.upper()))
        result_df = getattr(queries, name)(spark, inputs)
        assert (result_df.columns, collect_multiset(result_df)) == (
            list(expected.columns),
            Counter(expected.fetchall()),
        )


def test_each_stage_processes_previous_stage_output(spark, inputs):
    docs_df = queries.read_table(spark, inputs, "documents")
    stage_outputs = []
    for _, apply_stage in corpus_pipeline.STAGES:
        input_df = stage_outputs[-1] if stage_outputs else docs_df
        conflicting_columns = {
            name: F.lit("mine")
            for name in ("kept", "n_removed_lines", "domain", "epoch", "length")
        }
        stage_outputs.append(
            stage(apply_stage(spark, input_df.withColumns(conflicting_columns), inputs))
        )
    filtered_df, trimmed_df, deduplicated_df, mixed_df, packed_df = stage_outputs
    assert all(df.dtypes == docs_df.dtypes for df in stage_outputs[:-1])

    def collect_synthetic_ids(df) -> list[int]:
        return sorted(row.doc_id for row in df.filter("doc_id >= 1000").collect())

    assert collect_synthetic_ids(filtered_df) == [
        1000,
        PASSAGE_HOLDER,
        EXACT_COPY,
        NEAR_COPY,
        UNNAMED,
        UNNAMED,
    ]
    assert collect_synthetic_ids(trimmed_df) == [
        1000,
        PASSAGE_HOLDER,
        NEAR_COPY,
        UNNAMED,
        UNNAMED,
    ]
    assert collect_synthetic_ids(deduplicated_df) == [1000, PASSAGE_HOLDER, UNNAMED]
    text, n_chars = collect_by_key(deduplicated_df, "doc_id", "text", "n_chars")[
        PASSAGE_HOLDER
    ]
    assert (len(split_words(text)), n_chars) == (90, len(text))
    assert (
        set(collect_multiset(mixed_df)) < set(collect_multiset(deduplicated_df))
        and max(collect_multiset(mixed_df).values()) == 2
    )
    assert collect_multiset(
        packed_df.filter("piece = 0"), "doc_id"
    ) == collect_multiset(mixed_df, "doc_id")


def test_all_stages_handle_empty_input(spark, inputs):
    empty_df = queries.read_table(spark, inputs, "documents").filter("doc_id < 0")
    results = run_in_parallel(
        spark,
        *[
            partial(apply_stage, spark, empty_df, inputs)
            for _, apply_stage in corpus_pipeline.STAGES
        ],
    )
    assert all(df.isEmpty() for df in results)
