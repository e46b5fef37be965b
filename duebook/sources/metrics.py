"""Collect aggregate metrics during query execution with Spark's Observation API."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Return the observed DataFrame and an Observation that is populated by its first action.

    Observe after the last shuffle where possible: adaptive query execution prunes empty stages,
    which also discards their metrics.
    """
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return df.observe(observation, *metric_exprs), observation


def compute_metrics(df: DataFrame, **metrics: Column) -> dict:
    """Compute small global aggregates over ``df`` without the shuffle that ``agg`` would add."""
    observed_df, observation = observe_metrics(df, **metrics)
    observed_df.write.format("noop").mode("append").save()
    return observation.get
