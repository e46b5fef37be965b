"""Queries for the warehouse dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.jobs import tables
from duebook.queries.defaults import Source, read_or_load_table, resolve_model


def calendar_dimension(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per date up to a year ahead, with holidays and business-day counts."""
    return resolve_model(spark, source).calendar_dimension


def employee_dimension(spark: SparkSession, source: Source) -> DataFrame:
    """Return current and former employees with their latest name."""
    return read_or_load_table(spark, source, tables.EMPLOYEE_DIMENSION)


def customer_dimension(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest record for each customer, with its type and reporting category."""
    return read_or_load_table(spark, source, tables.CUSTOMER_DIMENSION)


def customer_channel_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sales area per extract, with its assigned employees and commercial status."""
    return resolve_model(spark, source).customer_channel_status


def commercial_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the SCD Type 2 history of each customer's region, route, salespeople and status."""
    return read_or_load_table(spark, source, tables.COMMERCIAL_HISTORY)


def credit_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the SCD Type 2 history of each customer's credit terms, analyst and collector."""
    return read_or_load_table(spark, source, tables.CREDIT_HISTORY)


def analyst_dimension(spark: SparkSession, source: Source) -> DataFrame:
    """Return credit analysts and work pools, classified by how their accounts are collected."""
    return read_or_load_table(spark, source, tables.ANALYST_DIMENSION)


def region_channel_members(spark: SparkSession, source: Source) -> DataFrame:
    """Return every region and channel that a fact row can reference."""
    return read_or_load_table(spark, source, tables.REGION_CHANNEL_MEMBERS)
