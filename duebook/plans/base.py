"""Tables as attributes that are built on first use."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial, wraps
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from duebook.session import run_concurrently
from duebook.sources.scratch import materialize_compressed


class Plan:
    """A set of related tables. Only those that are asked for, and their inputs, are built."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.locks: dict[str, Lock] = {}

    def gather(self, *names: str) -> list[DataFrame]:
        """Build independent tables side by side."""
        return run_concurrently(
            self.spark, [partial(getattr, self, name) for name in names]
        )


class _LockedCachedProperty(cached_property):
    """A cached property that two threads never compute twice."""

    def __get__(self, plan: Plan | None, owner: type | None = None):
        if plan is None:
            return self
        with plan.locks.setdefault(self.attrname, Lock()):
            return super().__get__(plan, owner)


def view(build: Callable[..., DataFrame]) -> cached_property:
    """A table that stays a lazy DataFrame, so each reader's filters and columns are pushed in."""
    return _LockedCachedProperty(build)


def shared(build: Callable[..., DataFrame]) -> cached_property:
    """A table that is computed once and written down, for several readers or ahead of its one."""

    @wraps(build)
    def build_and_write(plan: Plan) -> DataFrame:
        return materialize_compressed(build(plan), build.__name__)

    return _LockedCachedProperty(build_and_write)
