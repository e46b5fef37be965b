"""Built-in reports and audited job runs. Each query takes a Spark session and a source.

The source is either a directory of extracts or a ``Receivables`` model, which allows a custom
as-of date, custom rules or stored tables. Queries that write tables use a scratch store; use
``duebook.jobs`` to persist them.

Each query with an exact result has a DuckDB statement of the same name alongside it as a reference
implementation in plain SQL. The tests check that both return the same result.
"""
