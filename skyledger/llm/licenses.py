"""Detect licence texts and notices using the Dice coefficient over word bigrams.

A passage is one or more consecutive sentences or lines. If a passage has a bigrams, a template has b, and their
multiset intersection has c, the coefficient is 2c / (a + b). To reach a threshold t, a must lie between
b * t / (2 - t) and b * (2 - t) / t, and c must be at least that lower bound. These bounds prune candidate templates,
first per document and then per passage. The scan requires no shuffle.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyledger.llm.arrays import offsets_to_row_indices, row_sums, window_hashes
from skyledger.llm.columns import add_text_metrics
from skyledger.llm.license_templates import (
    USAGE_CATEGORIES,
    LicenseTemplate,
    standard_templates,
)
from skyledger.llm.words import TokenizedTexts, hash_strings

# Maps each spelling variant to its canonical form.
_SPELLING_VARIANTS = {
    "licenc": "licens",
    "https": "http",
    "acknowledgement": "acknowledgment",
}
_RESULT_SCHEMA = (
    "license_id string, dice double, usage string, "
    "licenses array<struct<license_id: string, usage: string, dice: double, first_word: long, n_words: long>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    *,
    min_percent: int = 85,
) -> DataFrame:
    """Add a `licenses` column listing the passages of `text` that match a template with Dice of at least `min_percent`.

    When matches overlap, the highest-scoring one (shared bigrams times Dice) is kept; ties go to the earlier passage,
    then to the earlier template. `first_word` and `n_words` are measured in normalised words. `license_id` and `dice`
    come from the best match, and `usage` is the most restrictive category across all matches. If nothing matches, as
    with null or empty text, these three are null and the list is empty. Each row is scanned independently of its id
    and other columns.
    """
    matcher = LicenseMatcher(
        standard_templates() if templates is None else templates, min_percent
    )
    broadcast_matcher = docs.sparkSession.sparkContext.broadcast(matcher)

    def scan_batch(texts: pa.Array) -> dict[str, list]:
        results = broadcast_matcher.value.matches(texts)
        return {
            "license_id": [
                matches[0]["license_id"] if matches else None for matches in results
            ],
            "dice": [matches[0]["dice"] if matches else None for matches in results],
            "usage": [
                max(
                    (match["usage"] for match in matches),
                    key=USAGE_CATEGORIES.index,
                    default=None,
                )
                for matches in results
            ],
            "licenses": results,
        }

    return add_text_metrics(docs, scan_batch, _RESULT_SCHEMA)


class _NormalisedTexts(NamedTuple):
    """Bigram hashes and sentence start positions (in words) for a batch of texts, each with per-text offsets."""

    bigrams: np.ndarray
    bigram_offsets: np.ndarray
    sentence_starts: np.ndarray
    sentence_offsets: np.ndarray


def _normalise(texts: pa.Array) -> _NormalisedTexts:
    """Normalise case and spelling variants, treating non-alphanumeric characters as whitespace."""
    sentences = pc.split_pattern(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[.!?;]\s", "\n"), "\n"
    )
    words = TokenizedTexts.of(
        pc.replace_substring_regex(sentences.flatten(), r"[^\pL\pN ]+", " ")
    )
    vocabulary = words.distinct
    offsets = sentences.offsets.to_numpy()
    for variant, canonical in _SPELLING_VARIANTS.items():
        vocabulary = pc.replace_substring(vocabulary, variant, canonical)
    bigrams = window_hashes(
        hash_strings(vocabulary)[words.codes], words.offsets[offsets], 2
    )
    return _NormalisedTexts(*bigrams, words.offsets, offsets)


class _Match(NamedTuple):
    weakness: float
    start: int
    template: int
    stop: int
    dice: float


class LicenseMatcher:
    """Match texts against templates using a bigram-by-template count matrix and per-template passage size bounds."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_percent: int):
        bigrams, offsets, *_ = _normalise(
            pa.array([template.text for template in templates], pa.string())
        )
        self._templates = list(templates)
        self._min_percent = min_percent
        self._sizes = np.diff(offsets)
        if not templates or not self._sizes.all() or not 1 <= min_percent <= 100:
            raise ValueError(
                "A scan needs templates of two words or more, and min_percent between 1 and 100"
            )
        self._least = -(-self._sizes * min_percent // (200 - min_percent))
        self._most = self._sizes * (200 - min_percent) // min_percent
        bigram_ids, unique_bigrams = pd.factorize(bigrams)
        self._bigrams = pd.Index(unique_bigrams)
        # The extra all-zero last row (index -1) represents bigrams that appear in no template.
        self._counts = np.zeros((len(unique_bigrams) + 1, len(templates)), np.int32)
        np.add.at(self._counts, (bigram_ids, offsets_to_row_indices(offsets)), 1)

    def matches(self, texts: pa.Array) -> list[list[dict]]:
        """Return the matches for each text, highest score first."""
        bigrams, offsets, sentence_starts, sentence_offsets = _normalise(texts)
        bigram_ids = self._bigrams.get_indexer(bigrams)
        results = [[] for _ in range(len(texts))]
        for text_idx in np.flatnonzero(
            row_sums(bigram_ids >= 0, offsets) >= self._least.min()
        ):
            boundaries = np.unique(
                sentence_starts[
                    sentence_offsets[text_idx] : sentence_offsets[text_idx + 1] + 1
                ]
            )
            candidates = self._passages(
                bigram_ids[offsets[text_idx] : offsets[text_idx + 1]],
                boundaries - boundaries[0],
            )
            results[text_idx] = [
                self._describe(match) for match in _drop_overlapping_matches(candidates)
            ]
        return results

    def _passages(
        self, bigram_ids: np.ndarray, boundaries: np.ndarray
    ) -> Iterator[_Match]:
        """Yield all matches in one text, given its bigrams' count matrix rows and its sentence boundaries in words."""
        unique_ids, counts = np.unique(bigram_ids, return_counts=True)
        candidate_ids = np.flatnonzero(
            np.minimum(self._counts[unique_ids], counts[:, None]).sum(axis=0)
            >= self._least
        )
        if not len(candidate_ids):
            return
        min_sizes = self._least[candidate_ids]
        max_sizes = self._most[candidate_ids]
        hits = np.flatnonzero(bigram_ids >= 0)
        hits_in_window = np.searchsorted(
            hits, boundaries + max_sizes.max()
        ) - np.searchsorted(hits, boundaries)
        for start_idx in np.flatnonzero(hits_in_window >= min_sizes.min()):
            start = int(boundaries[start_idx])
            sizes = (
                boundaries[
                    start_idx
                    + 1 : np.searchsorted(
                        boundaries, start + max_sizes.max() + 1, side="right"
                    )
                ]
                - start
                - 1
            )
            in_bounds = (min_sizes <= sizes[:, None]) & (sizes[:, None] <= max_sizes)
            sizes = sizes[in_bounds.any(axis=1)]
            template_ids = candidate_ids[in_bounds.any(axis=0)]
            passage = bigram_ids[start : start + sizes.max(initial=0)]
            is_shared = (
                _count_prior_occurrences(passage)[:, None]
                < self._counts[passage[:, None], template_ids]
            )
            shared_counts = is_shared.cumsum(axis=0)[sizes - 1]
            total_sizes = sizes[:, None] + self._sizes[template_ids]
            for size_idx, template_idx in zip(
                *np.nonzero(200 * shared_counts >= self._min_percent * total_sizes)
            ):
                shared = int(shared_counts[size_idx, template_idx])
                total = int(total_sizes[size_idx, template_idx])
                stop = start + int(sizes[size_idx]) + 1
                yield _Match(
                    -shared * shared / total,
                    start,
                    int(template_ids[template_idx]),
                    stop,
                    2 * shared / total,
                )

    def _describe(self, match: _Match) -> dict:
        license_id, usage, _ = self._templates[match.template]
        span = {"first_word": match.start, "n_words": match.stop - match.start}
        return {"license_id": license_id, "usage": usage, "dice": match.dice} | span


def _count_prior_occurrences(values: np.ndarray) -> np.ndarray:
    """Count, for each element, the earlier elements with the same value."""
    order = np.argsort(values, kind="stable")
    prior_counts = np.zeros(len(values), np.int64)
    prior_counts[order] = np.arange(len(values)) - np.searchsorted(
        values[order], values[order]
    )
    return prior_counts


def _drop_overlapping_matches(candidates: Iterator[_Match]) -> Iterator[_Match]:
    boundaries = []
    for match in sorted(candidates):
        insert_idx = bisect_right(boundaries, match.start)
        if insert_idx % 2 == 0 and (
            insert_idx == len(boundaries) or match.stop <= boundaries[insert_idx]
        ):
            boundaries[insert_idx:insert_idx] = match.start, match.stop
            yield match
