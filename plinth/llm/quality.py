"""Quality filtering by weak supervision, using only built-in Spark functions.

Each rule votes good, votes bad or abstains. Expectation-maximisation (EM) estimates each rule's
accuracy on good and bad documents without labels (Dawid and Skene, 1979). Documents are then
classified by their posterior probability of being good, so a single unreliable rule cannot reject one.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.llm.documents import as_documents, digest, restore_columns
from plinth.llm.steps import ScratchSpace, save
from plinth.llm.text_statistics import STATISTICS, with_statistics

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# The model is fitted on the counts of vote patterns, of which there are at most 3 ** MAX_RULES.
MAX_RULES = 12

# Pseudocounts of correct and incorrect votes, used to smooth each accuracy estimate.
_PRIOR_RIGHT, _PRIOR_WRONG = 3.0, 1.0
_MAX_ITERATIONS, _TOLERANCE = 200, 1e-7

VoteCounts = Mapping[tuple[int, ...], int]


class LabelingRule(NamedTuple):
    """SQL predicates on the text statistics. The rule abstains if neither matches or the text has no words."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        cases = (
            F.when(F.expr("n_words = 0"), ABSTAIN)
            .when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
        )
        return cases.otherwise(ABSTAIN)


RULES = (
    LabelingRule("symbols", "n_symbols <= 0.03 * n_words", "n_symbols > 0.1 * n_words"),
    LabelingRule(
        "shouting", "n_capital_runs <= 0.05 * n_words", "n_capital_runs > 0.3 * n_words"
    ),
    LabelingRule(
        "punctuation runs",
        "n_mark_runs <= 0.05 * n_words",
        "n_mark_runs > 0.2 * n_words",
    ),
    LabelingRule(
        "letters", "n_letters >= 0.9 * word_chars", "n_letters < 0.8 * word_chars"
    ),
    LabelingRule(
        "plain words",
        "n_plain_words >= 0.85 * n_words",
        "n_plain_words < 0.7 * n_words",
    ),
    LabelingRule(
        "function words",
        "n_short_words >= 0.2 * n_words",
        "n_short_words < 0.1 * n_words",
    ),
    LabelingRule(
        "word length",
        "word_chars BETWEEN 3 * n_words AND 7 * n_words",
        "word_chars NOT BETWEEN 2.5 * n_words AND 10 * n_words",
    ),
    LabelingRule(
        "repeated phrases",
        "n_repeat_words <= 0.2 * n_words",
        "n_repeat_words > 0.4 * n_words",
    ),
    LabelingRule(
        "repeated lines", "n_dup_lines <= 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"
    ),
)


class LabelModel(NamedTuple):
    """The prior probability of a good document, and each rule's accuracy on good and bad ones, excluding abstentions."""

    good_share: float
    accuracies: Sequence[tuple[float, float]]

    def evidence(self) -> list[dict[int, float]]:
        """Return each rule's log-odds contribution per vote. Rules no better than chance contribute zero."""
        return [
            {
                GOOD: max(math.log(sensitivity / (1 - specificity)), 0),
                ABSTAIN: 0,
                BAD: min(math.log((1 - sensitivity) / specificity), 0),
            }
            for sensitivity, specificity in self.accuracies
        ]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: Column) -> Column:
        weights = (
            F.when(votes[rule_idx] == GOOD, rule_weights[GOOD])
            .when(votes[rule_idx] == BAD, rule_weights[BAD])
            .otherwise(0.0)
            for rule_idx, rule_weights in enumerate(self.evidence())
        )
        return 1 / (1 + F.exp(-sum(weights, F.lit(self.prior_log_odds()))))


class QualityScores(NamedTuple):
    rows: DataFrame
    model: LabelModel


def score_quality(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = RULES,
    min_probability: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityScores:
    """Fit a label model and score each document.

    Returns the model and one row per input row: ``doc_id``, the text statistics, ``base_failed``,
    ``votes``, ``p_good`` and ``kept``.

    A text fails the base check if it has fewer than ``MIN_WORDS`` words (including null and empty
    texts) or more than half of its words are in repeated phrases. The model is fitted on, and
    classifies, the remaining rows. Texts are not truncated. Rows with null or duplicate ids are scored
    too, and ``min_probability`` is inclusive. Other columns are ignored, and empty input produces no
    rows and the prior model.
    """
    votes_df = save(
        _apply_rules(as_documents(docs, id_col, text_col), F.col("doc_id"), rules)
    ).rows
    return _fit_and_score(votes_df, len(rules), min_probability)


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = RULES,
    min_probability: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that ``score_quality`` marks as kept, with all original columns."""
    normalized_df = as_documents(docs, id_col, text_col).withColumn(
        "digest", digest("text")
    )
    with ScratchSpace() as scratch:
        votes_df = scratch.save(
            _apply_rules(normalized_df, F.col("digest"), rules)
        ).rows
        rejected_digests = save(
            _fit_and_score(votes_df, len(rules), min_probability)
            .rows.filter("NOT kept")
            .select("digest")
            .distinct()
        )
    return restore_columns(
        normalized_df.join(rejected_digests.for_join(), "digest", "left_anti"), docs
    )


def fit_label_model(counts: VoteCounts, n_rules: int) -> LabelModel:
    """Fit the label model with EM, given the document count for each vote pattern."""
    # Initialise patterns with at least two BAD votes as bad, to fix which latent class means "good".
    counts = dict(sorted(counts.items()))
    p_good = {votes: float(votes.count(BAD) < min(2, n_rules)) for votes in counts}
    for _ in range(_MAX_ITERATIONS):
        good_counts = {votes: n * p_good[votes] for votes, n in counts.items()}
        bad_counts = {votes: n - good_counts[votes] for votes, n in counts.items()}
        model = LabelModel(
            (sum(good_counts.values()) + 1) / (sum(counts.values()) + 2),
            [
                (
                    _estimate_accuracy(good_counts, rule_idx, GOOD),
                    _estimate_accuracy(bad_counts, rule_idx, BAD),
                )
                for rule_idx in range(n_rules)
            ],
        )
        prev_p_good, evidence, prior = p_good, model.evidence(), model.prior_log_odds()
        p_good = {
            votes: 1
            / (
                1
                + math.exp(
                    -prior
                    - sum(
                        rule_weights[vote]
                        for rule_weights, vote in zip(evidence, votes)
                    )
                )
            )
            for votes in counts
        }
        if all(
            abs(p_good[votes] - prev_p_good[votes]) < _TOLERANCE for votes in counts
        ):
            break
    return model


def _estimate_accuracy(
    expected_counts: Mapping[tuple[int, ...], float], rule_idx: int, label: int
) -> float:
    n_correct = _PRIOR_RIGHT + sum(
        n for votes, n in expected_counts.items() if votes[rule_idx] == label
    )
    n_incorrect = _PRIOR_WRONG + sum(
        n for votes, n in expected_counts.items() if votes[rule_idx] == -label
    )
    return n_correct / (n_correct + n_incorrect)


def _apply_rules(
    normalized_df: DataFrame, key: Column, rules: Sequence[LabelingRule]
) -> DataFrame:
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    votes = F.array(*(rule.vote() for rule in rules))
    return with_statistics(normalized_df).select(
        key, *STATISTICS, base_failed.alias("base_failed"), votes.alias("votes")
    )


def _fit_and_score(
    votes_df: DataFrame, n_rules: int, min_probability: float
) -> QualityScores:
    pattern_counts = (
        votes_df.filter("NOT base_failed").groupBy("votes").count().collect()
    )
    model = fit_label_model({tuple(votes): n for votes, n in pattern_counts}, n_rules)
    scored_df = votes_df.withColumn("p_good", model.posterior(F.col("votes")))
    return QualityScores(
        scored_df.withColumn(
            "kept", ~F.col("base_failed") & (F.col("p_good") >= min_probability)
        ),
        model,
    )
