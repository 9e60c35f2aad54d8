from collections import Counter
from itertools import pairwise
from os.path import commonprefix
from random import Random

import pytest
from pyspark.sql import functions as F

from skyledger.llm.line_dedup import remove_repeated_runs
from skyledger.llm.suffix_array import lcp_array, sort_suffixes
from skyledger.llm.words import WHITESPACE
from tests.helpers import collect_multiset, collect_by_key, frame
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text


def remove_repeated_substrings(
    texts: dict[int, str | None], min_chars: int
) -> dict[int, str | None]:
    """Compare every suffix with all earlier ones and delete the longest match if it has at least `min_chars` characters."""
    seen_suffixes, result = [], {}
    for doc_id, text in sorted(texts.items()):
        raw_lines = (text or "").split("\n")
        line_numbers = [
            number for number, line in enumerate(raw_lines) if line.strip(WHITESPACE)
        ]
        lines, deleted = [
            raw_lines[number].strip(WHITESPACE) for number in line_numbers
        ], set()
        for start in range(len(lines)):
            match = max(
                (commonprefix([lines[start:], suffix]) for suffix in seen_suffixes),
                key=len,
                default=[],
            )
            if sum(map(len, match)) >= min_chars:
                deleted.update(
                    range(line_numbers[start], line_numbers[start + len(match) - 1] + 1)
                )
            seen_suffixes.append(lines[start:])
        deleted.update(
            *[
                range(a, b)
                for a, b in pairwise(line_numbers)
                if a in deleted and b in deleted
            ]
        )
        result[doc_id] = text and "\n".join(
            line for number, line in enumerate(raw_lines) if number not in deleted
        )
    return result


def test_suffix_array_and_lcp_array_match_naive_sort(spark):
    rng = Random(1)
    sequences = [
        "".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(30)
    ] + ["a" * 23, "a" * 23 + "b"]
    suffixes = {
        100 * n + start: sequence[start:]
        for n, sequence in enumerate(sequences)
        for start in range(len(sequence))
    }
    first_chars = sorted(suffix[0] for suffix in suffixes.values())
    rows = [
        (
            position,
            len(suffix),
            first_chars.index(suffix[0]),
            first_chars.count(suffix[0]),
        )
        for position, suffix in suffixes.items()
    ]
    suffix_array_df = sort_suffixes(
        frame(spark, "position long, length long, rank long, ties long", *rows)
    )

    sorted_suffixes = sorted(suffixes.values())
    assert collect_by_key(suffix_array_df, "position", "rank") == {
        position: sorted_suffixes.index(suffix) for position, suffix in suffixes.items()
    }
    expected_lcp = {
        rank: len(commonprefix([a, b]))
        for rank, (a, b) in enumerate(pairwise(sorted_suffixes), start=1)
        if a != b
    }
    assert collect_by_key(lcp_array(suffix_array_df), "rank", "lcp") == expected_lcp


def test_deduplication_matches_brute_force(spark, many_partitions):
    rng = Random(2)
    sample_lines = ["a", "bb", " bb\r", "cccc", "d" * 7, "e" * 12, "", "  "]
    texts = [
        "\n".join(
            rng.choices([*sample_lines, generate_text(rng, 3)], k=rng.randint(1, 12))
        )
        for _ in range(90)
    ]
    texts = dict(enumerate([*texts, *texts[:5], *EDGE_CASE_TEXTS, "z\n" * 30]))
    deduplicated_df = remove_repeated_runs(
        documents(spark, texts.items()), min_chars=12
    )
    assert collect_by_key(
        deduplicated_df, "doc_id", "text"
    ) == remove_repeated_substrings(texts, 12)


def test_removes_short_repeats_regardless_of_document_frequency(spark):
    # Synthetic corpus: a footer shared by many documents, a run shared by two, and a line repeated within one.
    texts = [
        *[f"page {n}\nShare this" for n in range(12)],
        "a\nb\nfirst",
        "second\na\nb",
        "x\nthird\nx",
    ]
    expected = [
        texts[0],
        *[f"page {n}" for n in range(1, 12)],
        "a\nb\nfirst",
        "second",
        "x\nthird",
    ]
    deduplicated_df = remove_repeated_runs(documents(spark, enumerate(texts)))
    assert collect_by_key(deduplicated_df, "doc_id", "text") == dict(
        enumerate(expected)
    )


def test_reports_removed_runs_and_handles_edge_case_rows(spark):
    passage = generate_text(Random(3), 60)
    long_line = generate_text(Random(4), 100_000)
    rows = [
        (7, f"intro\n{passage}\nok"),
        (7, f"intro\n{passage}\nok"),
        (9, f"other\n{passage}\n\nok\nend\n{long_line}"),
        (None, passage),
        (11, long_line),
        (12, None),
    ]
    docs_df = documents(spark, rows).withColumns(
        {name: F.lit("mine") for name in ("runs", "a.b", "N_Removed_Lines")}
    )
    deduplicated_df = remove_repeated_runs(docs_df)
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "runs",
        "a.b",
        "n_removed_lines",
        "removed_runs",
    ]
    assert collect_multiset(
        deduplicated_df,
        "doc_id",
        "text",
        "runs",
        "n_removed_lines",
        F.get("removed_runs", 0),
    ) == Counter(
        [
            (7, rows[0][1], "mine", 0, None),
            (7, rows[0][1], "mine", 0, None),
            (9, f"other\nend\n{long_line}", "mine", 2, (1, 3, 2, 7)),
            (None, "", "mine", 1, (0, 0, 1, 7)),
            (11, "", "mine", 1, (0, 0, 1, 9)),
            (12, None, "mine", 0, None),
        ]
    )


def test_handles_empty_input_and_rejects_zero_min_chars(spark):
    assert remove_repeated_runs(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        remove_repeated_runs(documents(spark, []), min_chars=0)
