"""The load log, which records the outcome and duration of every step of every job run."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame

from duebook.sources.store import StagedWrite, TableStore

logger = logging.getLogger("duebook")

_LOG_FOLDER = "load_log"
_LOG_SCHEMA = (
    "run_id STRING, job STRING, step STRING, status STRING, row_count BIGINT, "
    "started TIMESTAMP, ended TIMESTAMP, seconds DOUBLE, message STRING"
)
_LOG_LEVEL_BY_STATUS = {"FAILED": logging.ERROR, "WARNING": logging.WARNING}


@dataclass
class StepResult:
    """The outcome of a job step. ``status`` is OK, SKIPPED, WARNING or FAILED."""

    store: TableStore
    status: str = "OK"
    row_count: int | None = None
    message: str | None = None

    def commit(self, *staged_writes: StagedWrite) -> None:
        """Commit the staged writes together, and record the row count collected while writing."""
        self.row_count = sum(staged_write.row_count for staged_write in staged_writes)
        self.store.commit(*staged_writes)

    def skip(self, reason: str = "no new extract") -> None:
        self.status, self.message = "SKIPPED", reason


class JobRun:
    """A single run of a job against a store."""

    def __init__(self, store: TableStore, job: str):
        self.store = store
        self.job = job
        self.run_id = uuid4().hex

    @contextmanager
    def step(self, name: str) -> Iterator[StepResult]:
        """Time and log the enclosed block. Exceptions are logged and re-raised, failing the run."""
        step = StepResult(self.store)
        started = datetime.now(UTC)
        try:
            yield step
        except BaseException as error:
            step.status, step.message = "FAILED", f"{type(error).__name__}: {error}"
            raise
        finally:
            self._write(name, step, started)

    def note(
        self,
        name: str,
        status: str = "OK",
        row_count: int | None = None,
        message: str | None = None,
    ) -> None:
        """Log a standalone result that has no timed step."""
        self._write(
            name, StepResult(self.store, status, row_count, message), datetime.now(UTC)
        )

    def check(
        self, name: str, violation_count: int, message: str | None = None
    ) -> None:
        """Log a data quality check. Violations produce a warning and never fail the run."""
        self.note(
            f"check {name}",
            "WARNING" if violation_count else "OK",
            violation_count,
            message,
        )

    def _write(self, name: str, step: StepResult, started: datetime) -> None:
        ended = datetime.now(UTC)
        record = {
            "run_id": self.run_id,
            "job": self.job,
            "step": name,
            "status": step.status,
            "row_count": step.row_count,
            "started": started.isoformat(),
            "ended": ended.isoformat(),
            "seconds": (ended - started).total_seconds(),
            "message": step.message,
        }
        line = json.dumps(record)
        logger.log(_LOG_LEVEL_BY_STATUS.get(step.status, logging.INFO), line)
        (
            self.store.root / f"{_LOG_FOLDER}/{self.run_id}-{uuid4().hex}.json"
        ).write_line(line)


def read_load_log(store: TableStore) -> DataFrame:
    """Read all steps logged in the store, across all runs."""
    return store.spark.read.schema(_LOG_SCHEMA).json(f"{store.root.path}/{_LOG_FOLDER}")
