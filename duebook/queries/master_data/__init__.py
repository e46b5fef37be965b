"""Queries for clean master data, with one snapshot per extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.queries.defaults import Source, resolve_model


def clean_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer identity, address and flags, excluding customers marked for deletion."""
    return resolve_model(spark, source).clean.customers


def clean_partner_roles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the partner role assignments for each sales area, with role and employee names."""
    return resolve_model(spark, source).clean.partner_roles


def clean_credit(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer credit limits, exposures and risk classes."""
    return resolve_model(spark, source).clean.credit


def clean_sales_areas(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's active sales areas, with route names."""
    return resolve_model(spark, source).clean.sales_areas


def clean_company_data(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer accounting data per company."""
    return resolve_model(spark, source).clean.company_data


def clean_dunning(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer dunning settings per company and dunning area."""
    return resolve_model(spark, source).clean.dunning
