"""Detect license notices in documents by word-level alignment against templates.

Matching ignores case, punctuation and line breaks, and tolerates inserted names and changed words.
Spark first prefilters texts by keyword, ruling out those that cannot match any template, so only
the few candidate texts are sent to Python for alignment. No shuffle is required.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import columns
from tickloom.llm.batches import map_sub_batches
from tickloom.llm.license_templates import TEMPLATES, Template
from tickloom.llm.patience import align

MIN_COVERAGE = 0.8
# Maximum length of a notice, as a multiple of its template's length.
STRETCH = 1.5

# Sequences of letters and digits, in Java and Python regex syntax.
_WORD_IN_SPARK = r"[\p{L}\p{N}]+"
_WORD = re.compile(r"[^\W_]+")
_NOTICES = (
    "array<struct<license: string, coverage: double, start: bigint, end: bigint>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each row's ``doc_id``, best-match ``license`` and ``coverage``, and all ``notices``.

    Coverage is the fraction of template words that are aligned. Each notice has a ``license``, a
    ``coverage``, and ``start`` and ``end`` offsets in code points. Notices are ranked by aligned
    words minus missing words; when notices overlap, only the best is kept. Ties are broken by
    earliest position, then by license name.

    Rows without a notice, including null or empty texts, get a null license and coverage 0. Null
    and duplicate ids are preserved. Other columns are ignored, and empty input returns no rows.
    """
    matchers = [_Matcher(template, min_coverage) for template in templates]
    keywords = sorted({word for matcher in matchers for word in matcher.telling_words})

    def scan_batch(batch: pa.RecordBatch) -> dict:
        notices = [
            _find_notices(text, matchers) if text else []
            for text in batch["text"].to_pylist()
        ]
        return {"doc_id": batch["doc_id"], "notices": notices}

    lowercase_words = F.transform(
        columns.words("text", _WORD_IN_SPARK), lambda word: F.lower(word)
    )
    may_match = F.arrays_overlap(lowercase_words, F.lit(keywords).cast("array<string>"))
    candidate_text = F.when(may_match, F.col("text")).otherwise("")
    prefiltered = columns.select_texts(docs).withColumn("text", candidate_text)
    return map_sub_batches(
        prefiltered, "text", scan_batch, f"doc_id bigint, notices {_NOTICES}"
    ).selectExpr(
        "doc_id",
        "get(notices, 0).license AS license",
        "coalesce(get(notices, 0).coverage, 0D) AS coverage",
        "notices",
    )


class _Match(NamedTuple):
    """An alignment over word positions ``first`` to ``last``, inclusive. Sorts best match first."""

    penalty: int
    first: int
    last: int
    license: str
    coverage: float


class _Matcher:
    """Finds alignments against one preprocessed template."""

    def __init__(self, template: Template, min_coverage: float) -> None:
        self._license = template.license
        self._words = _words(template.text)
        self._required, self._counts = _words(template.required), Counter(self._words)
        self._needed = math.ceil(round(min_coverage * len(self._words), 9))
        if not 0 < self._needed <= len(self._words):
            raise ValueError(
                "a template needs words, and the coverage must be above 0, up to 1"
            )
        # Every match contains one of these keywords. Prefer long words, which tend to be rare.
        max_missing = len(self._words) - self._needed
        self.telling_words = (
            self._required[:1] or sorted(self._words, key=len)[-max_missing - 1 :]
        )

    def may_match(self, vocabulary: set[str]) -> bool:
        """Return whether a text with this vocabulary could reach the minimum coverage."""
        return (
            sum(self._counts[word] for word in self._counts.keys() & vocabulary)
            >= self._needed
        )

    def matches(self, words: list[str]) -> Iterator[_Match]:
        """Yield alignments that reach the minimum coverage and contain the required words.

        Many sliding windows cover the same notice, and a window's word overlap with the template
        is an upper bound on its alignment length. Windows are therefore tried in descending order
        of overlap, and pruned if they cannot improve on an alignment they intersect.
        """
        window_size = int(STRETCH * len(self._words))
        best_length_by_start: Counter[int] = Counter()
        for overlap, start in sorted(
            self._promising_windows(words, window_size), reverse=True
        ):
            if overlap <= best_length_by_start[start]:
                continue
            pairs = align(words[start : start + window_size], self._words)
            aligned_words = {self._words[pos] for _, pos in pairs}
            if len(pairs) >= self._needed and aligned_words.issuperset(self._required):
                penalty = len(self._words) - 2 * len(pairs)
                coverage = len(pairs) / len(self._words)
                first = start + pairs[0][0]
                last = start + pairs[-1][0]
                yield _Match(penalty, first, last, self._license, coverage)
                for other_start in range(first - self._needed + 1, last + 1):
                    best_length_by_start[other_start] = max(
                        best_length_by_start[other_start], len(pairs)
                    )

    def _promising_windows(
        self, words: list[str], window_size: int
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(overlap, start)`` for windows containing enough template words, in any order."""
        positions = [pos for pos, word in enumerate(words) if word in self._counts]
        deficits = Counter(self._counts)
        overlap = 0
        right = 0
        for start in positions:
            while right < len(positions) and positions[right] < start + window_size:
                word = words[positions[right]]
                overlap += deficits[word] > 0
                deficits[word] -= 1
                right += 1
            if overlap >= self._needed and all(
                deficits[w] < self._counts[w] for w in self._required
            ):
                yield overlap, start
            deficits[words[start]] += 1
            overlap -= deficits[words[start]] > 0


def _find_notices(
    text: str, matchers: Sequence[_Matcher]
) -> list[tuple[str, float, int, int]]:
    words = _words(text)
    vocabulary = set(words)
    candidates = (matcher for matcher in matchers if matcher.may_match(vocabulary))
    selected, covered_positions = [], set()
    for match in sorted(
        {match for matcher in candidates for match in matcher.matches(words)}
    ):
        if covered_positions.isdisjoint(
            match_range := range(match.first, match.last + 1)
        ):
            selected.append(match)
            covered_positions.update(match_range)
    indexed_words = enumerate(_WORD.finditer(text)) if selected else ()
    spans = {
        pos: word.span() for pos, word in indexed_words if pos in covered_positions
    }
    return [
        (m.license, m.coverage, spans[m.first][0], spans[m.last][1]) for m in selected
    ]


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]
