"""PII detection and redaction.

Values that pass format validation are always reported. In addition, high-recall regexes generate overlapping
candidates, boosted trees score each on its format and context, and a calibrated threshold per PII kind filters them.
Everything runs in a single pass over the texts, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, coalesce, xxhash64

from pagefold.llm.batches import map_texts, sanitize_utf8
from pagefold.llm.boosting import BoostedTrees
from pagefold.llm.pii_examples import generate_synthetic_annotations
from pagefold.llm.pii_spans import (
    KINDS,
    N_FEATURES,
    Span,
    find_candidate_spans,
    find_validated_spans,
    extract_span_features,
)

RESULT_TYPE = "array<struct<kind string, start long, end long, probability double, certain boolean>>"
_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
        "certain": pa.bool_(),
    }
)
_CANDIDATES_PER_BATCH = 4096


@dataclass(frozen=True)
class PiiDetector:
    """PII detector with calibrated boosted ``trees`` and a minimum candidate probability for each PII kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls, examples: Iterable[tuple[str, list[Span]]], precision: float = 0.98
    ) -> PiiDetector:
        """Train a detector on texts and their annotated PII spans.

        Every third text is held out to calibrate the probabilities and tune the thresholds. Each kind gets the
        lowest threshold of at least 0.5 that reaches the target ``precision`` on the holdout set.
        """
        features, kinds, labels, holdout_flags = [], [], [], []
        for index, (text, pii_spans) in enumerate(examples):
            for span in find_candidate_spans(text):
                overlapping = [
                    other
                    for other in pii_spans
                    if other.start < span.end and span.start < other.end
                ]
                is_match = any(_matches_pii_span(span, other) for other in overlapping)
                # Skip partial and wrong-kind matches: they are neither positives nor true negatives.
                if is_match or not overlapping:
                    features.append(extract_span_features(text, span))
                    kinds.append(span.kind)
                    labels.append(is_match)
                    holdout_flags.append(index % 3 == 0)
        features, labels = np.array(features, float).reshape(-1, N_FEATURES), np.array(
            labels, bool
        )
        holdout = np.array(holdout_flags, bool)
        trees = BoostedTrees.fit(features[~holdout], labels[~holdout]).calibrated(
            features[holdout], labels[holdout]
        )
        probs, kinds, labels = (
            trees.probabilities(features[holdout]),
            np.array(kinds, str)[holdout],
            labels[holdout],
        )
        thresholds = {
            kind: _threshold_for_precision(
                probs[kinds == kind], labels[kinds == kind], precision
            )
            for kind in KINDS
        }
        return cls(trees, thresholds)

    def find(self, text: str) -> list[tuple[str, int, int, float, bool]]:
        """Return all validated spans, plus selected candidates (considered longest first) that add coverage."""
        findings = [(*span, 1.0, True) for span in find_validated_spans(text)]
        selected = sorted(
            self._selected(text),
            key=lambda pair: (pair[0].start - pair[0].end, -pair[1], pair[0]),
        )
        covered = bytearray(len(text) if selected else 0)
        for _, start, end, _, _ in findings if selected else ():
            covered[start:end] = b"\1" * (end - start)
        for (kind, start, end), prob in selected:
            if 0 in covered[start:end]:
                covered[start:end] = b"\1" * (end - start)
                findings.append((kind, start, end, prob, False))
        return sorted(
            findings,
            key=lambda finding: (finding[1], KINDS.index(finding[0]), finding[2]),
        )

    def redact(self, text: str) -> str:
        """Replace each finding with a placeholder such as ``[EMAIL]``. Overlapping findings share the first one."""
        parts, cursor = [], 0
        for kind, start, end, _, _ in self.find(text):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    def _selected(self, text: str) -> Iterator[tuple[Span, float]]:
        candidates = find_candidate_spans(text)
        while spans := list(islice(candidates, _CANDIDATES_PER_BATCH)):
            probs = self.trees.probabilities(
                np.array([extract_span_features(text, span) for span in spans], float)
            ).tolist()
            yield from (
                (span, prob)
                for span, prob in zip(spans, probs)
                if prob >= self.thresholds[span.kind]
            )


@cache
def default_detector() -> PiiDetector:
    """Return a detector trained on synthetic examples of common PII formats and hard negatives."""
    return PiiDetector.fit(generate_synthetic_annotations())


def train_detector(
    annotated_df: DataFrame, sample_rows: int = 10_000, precision: float = 0.98
) -> PiiDetector:
    """Train on up to ``sample_rows`` hash-sampled rows of ``text`` and ``spans`` (``kind``, ``start``, ``end``).

    Null texts are treated as empty and null spans are ignored. A kind with no holdout examples is detected only
    by format validation.
    """
    cleaned_df = annotated_df.select(
        sanitize_utf8("text").alias("text"), array_compact("spans").alias("spans")
    )
    sample = cleaned_df.orderBy(xxhash64("text", "spans")).limit(sample_rows).collect()
    examples = (
        (text, [Span(span.kind, span.start, span.end) for span in spans or ()])
        for text, spans in sample
    )
    return PiiDetector.fit(examples, precision)


def detect_pii(text: Column | str, detector: PiiDetector) -> Column:
    """Return the PII findings in the full text, ordered by start and kind. Null text yields an empty array.

    Each finding has a ``kind``, ``start`` and ``end`` offsets in code points, a ``probability``, and a ``certain``
    flag that is set if format validation alone identified it. Findings may overlap.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(detector.find, texts.to_pylist()), pa.list_(_FINDING_TYPE))

    return map_texts(detect_batch, sanitize_utf8(text), RESULT_TYPE)


def redact_pii(text: Column | str, detector: PiiDetector) -> Column:
    """Replace each finding with a placeholder for its kind. Nulls and texts without findings are unchanged."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        pairs = (
            (original, detector.redact(original)) for original in texts.to_pylist()
        )
        return pa.array(
            (
                None if redacted == original else redacted
                for original, redacted in pairs
            ),
            pa.string(),
        )

    return coalesce(map_texts(redact_batch, sanitize_utf8(text), "string"), text)


def _matches_pii_span(candidate: Span, pii_span: Span) -> bool:
    """Check that a candidate has the same kind as a PII span and covers it with at most 3 extra characters."""
    margins = (pii_span.start - candidate.start, candidate.end - pii_span.end)
    return candidate.kind == pii_span.kind and min(margins) >= 0 and sum(margins) <= 3


def _threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in [0.5, *np.unique(probs[probs > 0.5]).tolist()]:
        selected = labels[probs >= threshold]
        if selected.any() and selected.mean() >= precision:
            return threshold
    return np.inf
