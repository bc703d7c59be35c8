"""License notice detection using MinHash LSH over sliding windows, verified by containment.

Templates are grouped by length, and each group slides its own overlapping windows over a text, so
that any occurrence fits entirely in one window and makes up a known fraction of it. That fraction
gives a lower bound on the Jaccard similarity, which determines how many bands keep the false
negative rate under ``miss_rate``. Windows with too few template shingles to match are not hashed.

A window can contain several notices that share shingles, so a match is a span within the window.
Spans that combine shingles from adjacent notices are dropped in favour of those that do not.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.llm.batches import (
    HASH_MULTIPLIER,
    mix64,
    runs,
    shingle_hashes,
    slice_by_bytes,
    word_hashes,
)
from wardline.llm.license_notices import LICENSE_NOTICES

MATCH_TYPE = (
    "struct<license: string, first_word: long, end_word: long, containment: double>"
)
ROWS_PER_BAND = 2
# Inserted words may make an occurrence longer than its template by up to this factor.
WINDOW_LENGTH_FACTOR = 1.25
# Cap the total template size because the templates are shipped to every task.
MAX_TEMPLATE_WORDS = 2_000_000


class Match(NamedTuple):
    license: str
    first_word: int
    end_word: int
    containment: float


class CandidateMatch(NamedTuple):
    """A candidate match with ``held`` distinct template shingles at the positions in ``hits``."""

    match: Match
    hits: tuple[int, ...]
    held: int
    in_order: bool
    similarity: float


def text_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ordered shingle hashes of lowercased alphanumeric tokens, with per-text offsets."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\p{L}\p{N} ]+", " "
    )
    return shingle_hashes(*word_hashes(normalized), width)


def band_count(similarity: float, miss_rate: float) -> int:
    """Return how many bands keep false negatives within ``miss_rate`` at this similarity."""
    return math.ceil(math.log(miss_rate) / math.log1p(-(similarity**ROWS_PER_BAND)))


def band_keys(shingles: np.ndarray, num_bands: int) -> list[int]:
    """Compute one LSH key per band by combining ``ROWS_PER_BAND`` independent MinHash values."""
    seeds = mix64(np.arange(1, num_bands * ROWS_PER_BAND + 1, dtype=np.uint64))
    chunks = np.split(shingles, range(256, len(shingles), 256))
    signature = np.min(
        [mix64(chunk[:, None] ^ seeds).min(axis=0) for chunk in chunks], axis=0
    )
    keys = np.zeros(num_bands, np.uint64)
    for row in signature.reshape(ROWS_PER_BAND, num_bands):
        keys = keys * HASH_MULTIPLIER + row
    return keys.tolist()


@dataclass(frozen=True)
class WindowIndex:
    """An LSH index of templates whose occurrences have at most ``2 * stride`` shingles.

    Windows start every ``stride`` shingles and are three strides long. A match requires at least
    ``needed`` template shingles.
    """

    stride: int
    needed: int
    bands: int
    buckets: dict[int, list[int]]

    @classmethod
    def build(
        cls,
        stride: int,
        templates: dict[int, np.ndarray],
        containment: float,
        miss_rate: float,
    ) -> "WindowIndex":
        min_size = min(map(len, templates.values()))
        num_bands = band_count(
            containment * min_size / (3 * stride + (1 - containment) * min_size),
            miss_rate,
        )
        buckets = defaultdict(list)
        for template_id, shingles in templates.items():
            for key in band_keys(shingles, num_bands):
                buckets[key].append(template_id)
        return cls(
            stride, max(1, int(containment * min_size)), num_bands, dict(buckets)
        )

    def retrieve(
        self, shingles: np.ndarray, known_positions: np.ndarray
    ) -> Iterator[tuple[slice, int]]:
        """Yield (window, template id) for LSH collisions in windows around ``known_positions``."""
        window_ids = np.unique(
            np.maximum(known_positions[:, None] // self.stride - np.arange(3), 0)
        )
        starts = window_ids * self.stride
        hit_counts = known_positions.searchsorted(
            starts + 3 * self.stride
        ) - known_positions.searchsorted(starts)
        for start in starts[hit_counts >= self.needed].tolist():
            window = slice(start, start + 3 * self.stride)
            keys = self.buckets.keys() & band_keys(shingles[window], self.bands)
            for template_id in {
                template_id for key in keys for template_id in self.buckets[key]
            }:
                yield window, template_id


def _first_and_last_positions(shingles: np.ndarray) -> np.ndarray:
    """Return the first (row 0) and last (row 1) position of each distinct shingle, by hash order."""
    first_positions, from_end = (
        np.unique(s, return_index=True)[1] for s in (shingles, shingles[::-1])
    )
    return np.stack([first_positions, len(shingles) - 1 - from_end])


def _find_minimal_spans(
    hits: np.ndarray, shingles: np.ndarray
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield each minimal span of ``hits`` with its distinct shingle count.

    A span consists of contiguous runs of hits. It is minimal if dropping its first or last run
    would reduce the count.
    """
    starts, lengths = runs(hits - np.arange(len(hits)))
    ends = starts + lengths
    run_shingles = [
        set(shingles[hits[start:end]].tolist()) for start, end in zip(starts, ends)
    ]
    for first, start in enumerate(starts):
        span_shingles = set(run_shingles[first])
        only_in_first = set(run_shingles[first])
        yield hits[start : ends[first]], len(span_shingles)
        for last in range(first + 1, len(run_shingles)):
            only_in_first -= run_shingles[last]
            if not only_in_first:
                break
            if not run_shingles[last] <= span_shingles:
                span_shingles |= run_shingles[last]
                yield hits[start : ends[last]], len(span_shingles)


def _drop_cross_notice_matches(candidates: set[CandidateMatch]) -> set[Match]:
    """Drop matches assembled from fragments of adjacent notices.

    Notices are located by greedily selecting candidates with disjoint hits. Candidates in template
    order go first, since a span from the end of one notice to the start of the next is out of
    order; higher similarity breaks ties. Any other candidate may overlap several notices only if
    its template contains each of them in full.
    """
    notices = []
    claimed_hits = set()
    notices_by_pos = defaultdict(list)
    for candidate in sorted(
        candidates, key=lambda c: (-c.in_order, -c.similarity, -len(c.hits), c)
    ):
        if claimed_hits.isdisjoint(candidate.hits):
            claimed_hits.update(candidate.hits)
            for pos in range(candidate.hits[0], candidate.hits[-1] + 1):
                notices_by_pos[pos].append(len(notices))
            notices.append(candidate)

    matches = {notice.match for notice in notices}
    for match, hits, distinct_count, *_ in candidates:
        notice_ids = {
            i for pos in range(hits[0], hits[-1] + 1) for i in notices_by_pos[pos]
        }
        overlapping = [notices[i] for i in notice_ids]
        covers_all = set(hits).issuperset(
            pos for notice in overlapping for pos in notice.hits
        )
        if len(overlapping) == 1 or (
            covers_all and sum(notice.held for notice in overlapping) <= distinct_count
        ):
            matches.add(match)
    return matches


def _suppress_overlapping_matches(matches: set[Match]) -> list[Match]:
    """Drop matches that mostly overlap higher-ranked ones and return the rest in text order."""
    selected, covered_words = [], set()
    for match in sorted(
        matches, key=lambda m: (-m.containment, m.first_word - m.end_word, m)
    ):
        words = range(match.first_word, match.end_word)
        if 2 * len(covered_words.intersection(words)) <= len(words):
            selected.append(match)
            covered_words.update(words)
    return sorted(selected, key=lambda match: match.first_word)


class LicenseScanner:
    """Scans full texts for license templates, given as (license, text) pairs.

    A match is a span of a window that contains at least ``containment`` of a template's distinct
    shingles of ``width`` words. Case, punctuation and line breaks are ignored. The default width
    is 3 because notices can be as short as three words.
    """

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = LICENSE_NOTICES,
        width: int = 3,
        containment: float = 0.8,
        miss_rate: float = 1e-6,
    ):
        texts = pa.array([text for _, text in templates], pa.string())
        _, word_offsets = text_shingles(texts, 1)
        if not templates or np.diff(word_offsets).min() < width:
            raise ValueError(f"There must be templates, each of {width} words or more")
        if word_offsets[-1] > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"The templates must not exceed {MAX_TEMPLATE_WORDS} words in all"
            )

        shingles, offsets = text_shingles(texts, width)
        self.width, self.containment = width, containment
        self.names = [name for name, _ in templates]
        self.sets = [
            np.unique(template) for template in np.split(shingles, offsets[1:-1])
        ]
        self.orders = [
            _first_and_last_positions(template)
            for template in np.split(shingles, offsets[1:-1])
        ]
        self.known = pa.array(np.unique(shingles))
        by_stride = defaultdict(dict)
        for template_id, length in enumerate(np.diff(offsets)):
            stride = 2 ** max(
                0, math.ceil(math.log2(WINDOW_LENGTH_FACTOR * length / 2))
            )
            by_stride[stride][template_id] = self.sets[template_id]
        self.indexes = [
            WindowIndex.build(stride, shingle_sets, containment, miss_rate)
            for stride, shingle_sets in by_stride.items()
        ]

    def _stretches(
        self, template_id: int, shingles: np.ndarray, hits: np.ndarray
    ) -> Iterator[CandidateMatch]:
        template = self.sets[template_id]
        for span, distinct_count in _find_minimal_spans(hits, shingles):
            containment = distinct_count / len(template)
            if containment >= self.containment:
                positions = tuple(span.tolist())
                match = Match(
                    self.names[template_id],
                    positions[0],
                    positions[-1] + self.width,
                    containment,
                )
                first_positions, last_positions = self.orders[template_id][
                    :, template.searchsorted(shingles[span])
                ]
                in_order = bool((first_positions[:-1] < last_positions[1:]).all())
                extra_count = positions[-1] - positions[0] + 1 - distinct_count
                yield CandidateMatch(
                    match,
                    positions,
                    distinct_count,
                    in_order,
                    distinct_count / (len(template) + extra_count),
                )

    def _verified(
        self, shingles: np.ndarray, known_positions: np.ndarray
    ) -> Iterator[CandidateMatch]:
        for index in self.indexes:
            for window, template_id in index.retrieve(shingles, known_positions):
                template = self.sets[template_id]
                window_shingles = shingles[window]
                nearest = template.take(
                    template.searchsorted(window_shingles), mode="clip"
                )
                hits = window.start + np.flatnonzero(nearest == window_shingles)
                if len(hits) / len(template) >= self.containment:
                    yield from self._stretches(template_id, shingles, hits)

    def scan_texts(self, texts: pa.Array) -> list[list[Match]]:
        """Return the matches for each text in a batch."""
        results = []
        for chunk in slice_by_bytes(texts, texts, 1 << 21):
            shingles, offsets = text_shingles(chunk, self.width)
            known_positions = (
                pc.indices_nonzero(pc.is_in(shingles, self.known))
                .to_numpy()
                .astype(np.int64)
            )
            positions_by_text = np.split(
                known_positions, known_positions.searchsorted(offsets[1:-1])
            )
            for start, end, positions in zip(offsets, offsets[1:], positions_by_text):
                candidates = self._verified(shingles[start:end], positions - start)
                results.append(
                    _suppress_overlapping_matches(
                        _drop_cross_notice_matches(set(candidates))
                    )
                    if len(positions)
                    else []
                )
        return results

    def matches(self, text: Column) -> Column:
        """Return an array column of each text's matches, ordered by position.

        Each match has ``license``, ``first_word``, ``end_word`` and ``containment``. Overlaps are
        resolved by highest containment, then longest span, then license name. Null and empty texts
        have no matches. Each row is scanned independently.
        """
        fields = zip(Match._fields, (pa.string(), pa.int64(), pa.int64(), pa.float64()))
        arrow_type = pa.list_(pa.struct(list(fields)))

        @F.arrow_udf(f"array<{MATCH_TYPE}>")
        def license_matches(texts: pa.Array) -> pa.Array:
            return pa.array(self.scan_texts(texts), arrow_type)

        return license_matches(text)
