"""Detect and redact PII spans."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelens.llm.kernels.boosting import BoostedTrees
from farelens.llm.kernels.candidates import (
    PII_KINDS,
    PREFILTER_PATTERN,
    Span,
    find_high_confidence_spans,
    features,
    find_candidate_spans,
)

SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "stop": pa.int32(),
            "certain": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class PiiDetector:
    """A calibrated boosted-tree classifier for candidate spans, with a redaction threshold per PII kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[str, Collection[Span]]], precision: float = 0.98
    ) -> Self:
        """Train on texts and their ground-truth spans, holding out every third text for calibration and thresholds.

        Each kind uses the lowest threshold of at least 0.5 at which its held-out spans reach the given precision.
        """
        rows = [
            (i % 3 == 2, span[0], span in true_spans, features(text, span))
            for i, (text, true_spans) in enumerate(examples)
            for span in find_candidate_spans(text)
        ]
        if len({(held_out, label) for held_out, _, label, _ in rows}) < 4:
            raise ValueError(
                "The examples hold too few true and false candidates to train and calibrate on."
            )
        held_out, kinds, labels, samples = map(np.array, zip(*rows, strict=True))
        model = BoostedTrees.fit(samples[~held_out], labels[~held_out]).calibrated(
            samples[held_out], labels[held_out]
        )
        probs = model.probabilities(samples)

        def meets_precision(kind: str, threshold: float) -> bool:
            predicted_positive = held_out & (kinds == kind) & (probs >= threshold)
            return (
                labels[predicted_positive].sum() >= precision * predicted_positive.sum()
            )

        threshold_grid = np.linspace(0.5, 1, 51)
        return cls(
            model,
            {
                kind: next(
                    (float(t) for t in threshold_grid if meets_precision(kind, t)), 1.0
                )
                for kind in PII_KINDS
            },
        )

    def spans(self, text: str) -> list[tuple[str, int, int, bool]]:
        """Return the spans to redact, sorted by start offset and then kind.

        High-confidence spans are always included. Candidates that meet their threshold are added in descending order
        of probability, skipping any that overlap a span already selected.
        """
        selected = [(*span, True) for span in find_high_confidence_spans(text)]
        covered = bytearray(len(text))
        for _, start, stop, _ in selected:
            covered[start:stop] = b"\1" * (stop - start)
        accepted = []
        for batch in batched(
            (
                span
                for span in find_candidate_spans(text)
                if 1 not in covered[span[1] : span[2]]
            ),
            4096,
        ):
            probs = self.trees.probabilities(
                np.array([features(text, span) for span in batch])
            )
            accepted += [
                (-prob, *span)
                for prob, span in zip(probs, batch, strict=True)
                if prob >= self.thresholds[span[0]]
            ]
        for _, kind, start, stop in sorted(accepted):
            if 1 not in covered[start:stop]:
                covered[start:stop] = b"\1" * (stop - start)
                selected.append((kind, start, stop, False))
        return sorted(selected, key=lambda span: (span[1], PII_KINDS.index(span[0])))

    def span_lists(self, texts: pa.Array) -> pa.Array:
        """Return the PII spans of each text, with an empty list for nulls."""
        rows = zip(texts, _may_have_spans(texts).to_pylist(), strict=True)
        return pa.array(
            [
                self.spans(text.as_py()) if may_have_pii else []
                for text, may_have_pii in rows
            ],
            SPANS_TYPE,
        )

    def redacted(self, texts: pa.Array) -> pa.Array:
        """Replace each PII span with a tag such as ``[EMAIL]``. Overlapping spans share the first span's tag."""
        may_have_pii = _may_have_spans(texts)
        redacted_texts = [
            self._redacted(text.as_py()) for text in texts.filter(may_have_pii)
        ]
        return pc.replace_with_mask(
            texts, may_have_pii, pa.array(redacted_texts, texts.type)
        )

    def _redacted(self, text: str) -> str:
        parts, cursor = [], 0
        for kind, start, stop, _ in self.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, stop)
        return "".join([*parts, text[cursor:]])


def _may_have_spans(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, PREFILTER_PATTERN).fill_null(False)
