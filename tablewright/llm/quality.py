"""Document quality filtering: two fixed checks, then rules learned from labelled documents.

Metrics and rules are evaluated with built-in Spark expressions, in one pass and without a shuffle.
Training collects only the ratios of a bounded sample of labelled documents to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, bind_once, evaluate_once, quoted
from tablewright.functions.draws import random_long
from tablewright.llm.decision_list import Rule, first_matching_rule, learn_rules
from tablewright.llm.documents import bounded_sample
from tablewright.llm.text_statistics import RATIOS, text_counts, text_ratios

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_EXAMPLES = 20_000


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> list[Rule]:
    """Learn rules that identify documents labelled 0 among those that pass the fixed checks.

    Samples at most ``max_examples`` labelled ids using ``seed``. Null labels are ignored, rows are
    deduplicated by id, and conflicting labels resolve to the lowest. Returns no rules unless both
    classes are present.
    """
    labels_df = labels.select(
        F.col(quoted(key)).alias("id"), F.col(quoted(label)).alias("label")
    )
    sampled_labels = bounded_sample(labels_df.dropna(), "id", max_examples, seed)
    counts_df = (
        docs.select(F.col(quoted(key)).alias("id"), F.col(quoted(text)).alias("text"))
        .join(F.broadcast(sampled_labels), "id")
        .select("id", "label", evaluate_once(text_counts("text")).alias("counts"))
        .filter(~_fails_fixed_checks(F.col("counts")))
    )
    example = F.array(
        F.col("label").cast("double"), *text_ratios(F.col("counts")).values()
    )
    examples = counts_df.groupBy(random_long(["id"], seed, "example order")).agg(
        F.min(example)
    )
    matrix = np.reshape(
        [values for _, values in sorted(examples.collect())], (-1, 1 + len(RATIOS))
    )
    return learn_rules(dict(zip(RATIOS, matrix[:, 1:].T)), matrix[:, 0] == 0)


def quality_verdict(text: ColumnOrName, rules: Sequence[Rule]) -> Column:
    """Return a struct of the text's counts (see ``text_counts``) plus three result fields.

    ``base_failed`` is true if the text has fewer than 50 words (including null or empty text), or
    if over half of its words are in repeated runs. Otherwise, ``rule`` describes the first rule
    that rejects it. ``kept`` is true if the text passes both the fixed checks and the rules.
    """

    def apply_checks(counts: Column) -> Column:
        base_failed = _fails_fixed_checks(counts)
        rule = F.when(~base_failed, first_matching_rule(rules, text_ratios(counts)))
        return (
            counts.withField("base_failed", base_failed)
            .withField("kept", ~base_failed & rule.isNull())
            .withField("rule", rule)
        )

    return bind_once(text_counts(text), apply_checks)


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule], text: str = "text"
) -> DataFrame:
    """Return the rows that pass ``quality_verdict``, unchanged. Rows are evaluated independently."""
    return docs.filter(quality_verdict(quoted(text), rules)["kept"])


def _fails_fixed_checks(counts: Column) -> Column:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )
