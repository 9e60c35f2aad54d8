import re
from collections import Counter
from itertools import accumulate, combinations, pairwise
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm.license_templates import (
    BSD_2_TEXT,
    BSD_3_TEXT,
    MIT_TEXT,
    LicenseTemplate,
    standard_templates,
)
from skyledger.llm.licenses import LicenseMatcher, scan_licenses
from tests.helpers import collect_multiset
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)


def brute_force_matches(
    text: str, templates: list[LicenseTemplate], min_percent: int
) -> list[tuple]:
    """Compare every span of consecutive sentences with every template and return the best non-overlapping matches."""
    sentences = [re.findall(r"\w+", sentence) for sentence in re.split(r"\. |\n", text)]
    words = sum(sentences, [])
    candidates = []
    matches = []
    for start, stop in combinations(sorted({0, *accumulate(map(len, sentences))}), 2):
        for template_index, template in enumerate(templates):
            span_bigrams = Counter(pairwise(words[start:stop]))
            template_bigrams = Counter(pairwise(template.text.split()))
            n_common = (span_bigrams & template_bigrams).total()
            n_total = span_bigrams.total() + template_bigrams.total()
            if 200 * n_common >= min_percent * n_total:
                candidates.append(
                    (
                        -n_common * n_common / n_total,
                        start,
                        template_index,
                        stop,
                        2 * n_common / n_total,
                    )
                )
    for _, start, template_index, stop, dice in sorted(candidates):
        if all(
            stop <= match_start or start >= match_start + match_length
            for _, _, _, match_start, match_length in matches
        ):
            matches.append((*templates[template_index][:2], dice, start, stop - start))
    return matches


def test_pruned_search_matches_brute_force():
    rng = Random(1)
    templates = [
        LicenseTemplate(f"L{n}", "permissive", " ".join(rng.choices("abcd", k=n)))
        for n in (2, 3, 5, 8, 13, 30)
    ]
    separators = [" "] * 4 + [", ", ". ", "\n"]
    texts = [
        "".join(rng.choice("abcde") + rng.choice(separators) for _ in range(n % 60))
        for n in range(150)
    ]
    for min_percent in (50, 70, 100):
        matches_per_text = LicenseMatcher(templates, min_percent).matches(
            pa.array(texts)
        )
        assert [
            [tuple(match.values()) for match in matches] for matches in matches_per_text
        ] == [brute_force_matches(text, templates, min_percent) for text in texts]


def test_each_standard_template_matches_only_its_own_license():
    templates = standard_templates()
    matches_per_text = LicenseMatcher(templates, 85).matches(
        pa.array(
            [f"Some words.\n{template.text}.\nMore words." for template in templates]
        )
    )
    assert [
        [match["license_id"] for match in matches] for matches in matches_per_text
    ] == [[template.license_id] for template in templates]


def test_detects_licenses_anywhere_in_document(spark):
    rng = Random(2)
    cases = {
        f"{generate_text(rng, 300_000)}. RELEASED under the MIT licence! {generate_text(rng, 9)}": (
            "MIT",
            "permissive",
            1,
        ),
        "\n".join(
            f" * {line}" for line in apply_random_edits(rng, MIT_TEXT, 5).split("\n")
        ): ("MIT", "permissive", 1),
        BSD_2_TEXT: ("BSD-2-Clause", "permissive", 1),
        f"{BSD_3_TEXT}\nLicensed under CC BY-NC 4.0.": (
            "BSD-3-Clause",
            "non-commercial",
            2,
        ),
        "All rights reserved.\n"
        * 500: ("LicenseRef-All-Rights-Reserved", "proprietary", 500),
        "This work is licensed under the Imaginary License.": (None, None, 0),
        "We discussed why the MIT License is short, and all the rights that it grants.": (
            None,
            None,
            0,
        ),
        **dict.fromkeys(EDGE_CASE_TEXTS, (None, None, 0)),
    }
    rows = [*enumerate(cases), (None, BSD_2_TEXT), (None, BSD_2_TEXT)]
    scanned_df = scan_licenses(
        documents(spark, rows).withColumn("dice", F.lit("stale"))
    )
    expected = Counter((doc_id, *cases[text]) for doc_id, text in rows)
    assert (
        collect_multiset(
            scanned_df, "doc_id", "license_id", "usage", F.size("licenses")
        )
        == expected
    )


def test_handles_empty_input_and_rejects_invalid_templates(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        LicenseMatcher([LicenseTemplate("X", "permissive", "single")], 85)
