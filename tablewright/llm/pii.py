"""Detect and redact personally identifiable information (PII).

Pattern matching finds PII with a fixed format. A skip-chain conditional random field (CRF) adds
names, other identifying numbers and secrets, which can only be recognised from context, and labels
repeated mentions consistently across a document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName
from tablewright.llm.batches import apply_in_chunks
from tablewright.llm.documents import bounded_sample, select_id_and_text
from tablewright.llm.pii_examples import Example, generate_synthetic_examples
from tablewright.llm.pii_features import FEATURE_COUNT, Featurizer
from tablewright.llm.pii_patterns import Span, pattern_spans
from tablewright.llm.skip_chain import SkipChainCRF, fit_crf

TAGGED_KINDS = ("name", "number", "secret")
MAX_EXAMPLES = 800

_BACKGROUND_CHARACTERS = 2000
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


@dataclass(frozen=True)
class PiiTagger:
    """Tag tokens whose probability of being PII is at least ``min_confidence``."""

    model: SkipChainCRF
    min_confidence: float = 0.7
    featurizer: Featurizer = field(default_factory=Featurizer)

    @classmethod
    def fit(cls, examples: Sequence[Example]) -> PiiTagger:
        """Train on texts in which every span of the ``TAGGED_KINDS`` is annotated."""
        texts = [text for text, _ in examples]
        tokens = Featurizer().tokens(texts, list(map(pattern_spans, texts)))
        labels = tokens.enclosing([spans for _, spans in examples], TAGGED_KINDS)
        return cls(fit_crf(tokens.graph, labels, 1 + len(TAGGED_KINDS), FEATURE_COUNT))

    @classmethod
    def for_corpus(
        cls,
        docs: DataFrame,
        *,
        key: str = "doc_id",
        text: str = "text",
        max_examples: int = MAX_EXAMPLES,
        seed: int = 0,
    ) -> PiiTagger:
        """Train on synthetic PII inserted into excerpts of at most ``max_examples`` documents."""
        excerpts = select_id_and_text(docs, key, text).withColumn(
            "text", F.substring("text", 1, _BACKGROUND_CHARACTERS)
        )
        sampled_rows = sorted(
            bounded_sample(excerpts, "id", max_examples, seed).collect()
        )
        return cls.fit(
            generate_synthetic_examples(
                [row.text for row in sampled_rows], max_examples, seed
            )
        )

    def spans(self, text: ColumnOrName) -> Column:
        """Return all ``(kind, start, end)`` PII spans in the full text, with code point offsets.

        A null text yields an empty array. Spans are ordered by kind, pattern-based kinds first, and
        then by start. Spans of different kinds may overlap, but the CRF never adds a span inside a
        pattern match.
        """

        def find_personal_data(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.find(texts.fill_null("").to_pylist()), pa.list_(_SPAN_TYPE)
            )

        return apply_in_chunks(
            find_personal_data, text, "array<struct<kind:string,start:long,end:long>>"
        )

    def redact(self, text: ColumnOrName) -> Column:
        """Replace each PII span with a placeholder such as ``[EMAIL]``.

        Overlapping spans share one placeholder. Nulls and texts without PII are returned unchanged.
        """

        def mask_personal_data(texts: pa.Array) -> pa.Array:
            text_list = texts.to_pylist()
            spans_by_text = self.find([text or "" for text in text_list])
            return pa.array(map(_mask_spans, text_list, spans_by_text), pa.string())

        return apply_in_chunks(mask_personal_data, text, "string")

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the PII spans of each text in a batch, as described in ``spans``."""
        spans_by_text = list(map(pattern_spans, texts))
        tokens = self.featurizer.tokens(texts, spans_by_text)
        probs, _ = self.model.marginals(tokens.graph)
        is_tagged = (1 - probs[0] >= self.min_confidence) & ~tokens.in_pattern
        labels = np.where(is_tagged, probs.argmax(axis=0), 0)
        is_continuation = tokens.adjoins & (labels == np.roll(labels, 1))
        for label, kind in enumerate(TAGGED_KINDS, start=1):
            first_tokens = np.flatnonzero((labels == label) & ~is_continuation)
            last_tokens = np.flatnonzero(
                (labels == label) & ~np.roll(is_continuation, -1)
            )
            span_bounds = np.array(
                [
                    tokens.text[first_tokens],
                    tokens.start[first_tokens],
                    tokens.end[last_tokens],
                ]
            )
            for text_index, start, end in span_bounds.T.tolist():
                spans_by_text[text_index].append(Span(kind, start, end))
        return spans_by_text


def _mask_spans(text: str | None, spans: Sequence[Span]) -> str | None:
    if not spans:
        return text
    parts, position = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join(parts) + text[position:]
