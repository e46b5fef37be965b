"""Validate approximate results against exact counts, or evaluate them on held-out months."""

from collections import defaultdict
from math import ceil

import pytest
from pyspark.sql.functions import lit
from duebook.operators.likelihood import fit_likelihood_model
from duebook.queries.statements import statement
from tests.support import duckdb_over, frame, rows_of

PORTFOLIO_SCHEMA = (
    "customer_id STRING, collected INT, bucket STRING, handling STRING, "
    "cutoff DATE, days_overdue INT"
)


def query_exact_rows(model, statement_name, columns, where="true"):
    sql = f"SELECT {columns} FROM ({statement(statement_name)}) WHERE {where}"
    return duckdb_over(model.extracts.folder).execute(sql).fetchall()


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_likelihood_model_learns_customer_behavior_without_label_leakage(spark):
    def make_portfolio(*rows, years=(2026,)):
        cutoffs = [
            f"{year}-{month:02d}-04" for year in years for month in (4, 6, 9, 11)
        ]
        records = [
            (*row, "B", "GESTIONABLE", cutoff, 9) for row in rows for cutoff in cutoffs
        ]
        return frame(spark, PORTFOLIO_SCHEMA, *records)

    model = fit_likelihood_model(
        make_portfolio(("prompt", 1), ("slow", 0), years=range(2021, 2026))
    )
    holdout_df = make_portfolio(("prompt", 0), ("slow", 1), ("unknown", 1))

    scores = dict(rows_of(model.score(holdout_df), "customer_id", "likelihood"))
    assert scores["slow"] < 0.25 < scores["unknown"] < 0.75 < scores["prompt"]
    unlabelled_df = holdout_df.withColumn("collected", lit(None))
    assert (
        dict(rows_of(model.score(unlabelled_df), "customer_id", "likelihood")) == scores
    )
    assert set(
        rows_of(fit_likelihood_model(make_portfolio()).score(holdout_df), "likelihood")
    ) == {(0.0,)}
