"""A model of the probability that each open invoice is collected within the month.

The model is additive on the log-odds, with effects for the ageing bucket, the lateness within that
bucket, the account's handling type and the customer. Effects are fitted stagewise, each by a
Newton step on the residuals of the earlier ones, and shrunk towards zero where history is sparse.
Each step is a single aggregation, so the customers never have to fit on one machine.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from duebook.operators.skew import skew_join
from duebook.sources.scratch import materialize

# Days overdue at month end, binned on a square-root scale so that bins widen with age.
_DAYS_AT_MONTH_END = "(days_overdue + datediff(last_day(cutoff), cutoff))"
_LATENESS = f"int(sign({_DAYS_AT_MONTH_END}) * floor(sqrt(abs({_DAYS_AT_MONTH_END}))))"

# Feature columns and prior weight of each effect fitted after the bucket effect.
_EFFECT_SPECS = (
    (("bucket", "lateness"), 5.0),
    (("bucket", "handling"), 5.0),
    (("customer_id",), 3.0),
)

# Pseudo-count that smooths each bucket's collection rate towards the overall rate.
_BUCKET_PRIOR_ROWS = 2.0

# Clip Newton steps, which overshoot when the current odds are extreme.
_MAX_STEP = 2.0


def _with_features(portfolio: DataFrame) -> DataFrame:
    return portfolio.selectExpr("*", f"{_LATENESS} AS lateness")


@dataclass(frozen=True)
class LikelihoodModel:
    """A log-odds intercept and one lookup table per effect. Unseen feature values add zero."""

    intercept: float
    effects: tuple[DataFrame, ...] = ()

    def plus(self, effect: DataFrame) -> LikelihoodModel:
        return LikelihoodModel(
            self.intercept, (*self.effects, materialize(effect, "effect"))
        )

    def predict(self, features: DataFrame) -> DataFrame:
        scored = features.withColumn("log_odds", lit(self.intercept))
        for effect in self.effects:
            scored = skew_join(
                scored, effect, effect.drop("effect").columns, "left"
            ).selectExpr(
                *features.columns, "log_odds + coalesce(effect, 0) AS log_odds"
            )
        return scored.selectExpr(
            *features.columns, "1 / (1 + exp(-log_odds)) AS likelihood"
        )

    def score(self, portfolio: DataFrame) -> DataFrame:
        """Add ``likelihood``, using only features known as of each row's cut-off."""
        return self.predict(_with_features(portfolio)).select(
            *portfolio.columns, "likelihood"
        )


def _fit_bucket_effect(group_counts: DataFrame, overall_odds: float) -> DataFrame:
    """Estimate each bucket's log-odds relative to ``overall_odds``, with slight shrinkage."""
    prior_successes = _BUCKET_PRIOR_ROWS * overall_odds / (1 + overall_odds)
    successes = F.sum("successes") + prior_successes
    failures = F.sum("trials") + _BUCKET_PRIOR_ROWS - successes
    return group_counts.groupBy("bucket").agg(
        F.log(successes / failures / overall_odds).alias("effect")
    )


def _newton_step(
    predictions: DataFrame, feature_cols: Sequence[str], prior_weight: float
) -> DataFrame:
    gradient = "sum(weight * (successes - trials * likelihood))"
    curvature = (
        f"(sum(weight * trials * likelihood * (1 - likelihood)) + {prior_weight})"
    )
    step = f"greatest(-{_MAX_STEP}, least({_MAX_STEP}, {gradient} / {curvature}))"
    return predictions.groupBy(*feature_cols).agg(expr(f"{step} AS effect"))


def fit_likelihood_model(history: DataFrame) -> LikelihoodModel:
    """Fit the model on historical portfolio rows. With no history, the model predicts zero.

    Customers tend to pay invoices together, so each customer-month is weighted as one observation.
    """
    group_counts = materialize(
        _with_features(history)
        .groupBy("customer_id", "cutoff", "bucket", "handling", "lateness")
        .agg(expr("count(*) AS trials"), expr("count_if(collected > 0) AS successes"))
        .selectExpr(
            "*", "1 / sum(trials) OVER (PARTITION BY customer_id, cutoff) AS weight"
        ),
        "likelihood_cells",
    )
    trials, successes = group_counts.selectExpr("sum(trials)", "sum(successes)").first()
    if not trials:
        return LikelihoodModel(float("-inf"))
    overall_odds = (successes + 0.5) / (trials - successes + 0.5)
    model = LikelihoodModel(log(overall_odds)).plus(
        _fit_bucket_effect(group_counts, overall_odds)
    )
    for feature_cols, prior_weight in _EFFECT_SPECS:
        model = model.plus(
            _newton_step(model.predict(group_counts), feature_cols, prior_weight)
        )
    return model
