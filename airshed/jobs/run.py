"""The run record that every job returns and persists to its store."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame

from airshed import files
from airshed.sources.store import Store

logger = logging.getLogger(__name__)

SUCCESS = "success"
PARTIAL_SUCCESS = "partial_success"
FAILED = "failed"


@dataclass
class Run:
    """Status, metrics and outputs of a job run.

    Attributes:
        steps: Names of the completed steps, in order.
        errors: Error messages, including those of non-fatal errors.
        facts: Metrics and metadata reported by the steps.
        outputs: Output tables, as read back from the store.
        failure: The exception that aborted the job, if any.
    """

    job: str
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    ended_at: datetime | None = None
    status: str = SUCCESS
    steps: list[str] = field(default_factory=list)
    errors: list[str] = field(default_factory=list)
    facts: dict[str, Any] = field(default_factory=dict)
    outputs: dict[str, DataFrame] = field(default_factory=dict)
    failure: Exception | None = None

    def completed(self, step: str, **metrics: Any) -> None:
        logger.info("%s: %s done %s", self.job, step, metrics or "")
        self.steps.append(step)
        self.facts |= metrics

    def include(self, child_run: Run, raise_on_failure: bool = True) -> None:
        """Merge a child run into this one, re-raising its failure if ``raise_on_failure``."""
        self.steps += child_run.steps
        self.facts |= child_run.facts
        self.outputs |= child_run.outputs
        if raise_on_failure:
            child_run.or_raise()
        self.errors += child_run.errors
        if child_run.status == PARTIAL_SUCCESS:
            self.status = PARTIAL_SUCCESS

    def or_raise(self) -> Run:
        """Return this run, or raise its exception if it failed."""
        if self.failure is not None:
            raise self.failure
        return self

    def to_json(self) -> str:
        fields = ("job", "status", "started_at", "ended_at", "steps", "errors", "facts")
        return json.dumps({name: getattr(self, name) for name in fields}, default=str)


@contextmanager
def record_run(store: Store, job: str) -> Iterator[Run]:
    """Track a job run and persist its record. Exceptions in the block are recorded, not raised."""
    run = Run(job)
    try:
        yield run
    except Exception as error:
        logger.exception("%s failed", job)
        run.status, run.failure = FAILED, error
        run.errors.append(f"{type(error).__name__}: {error}")
    run.ended_at = datetime.now(UTC)
    path = f"{store.runs}/{run.ended_at:%Y%m%d_%H%M%S_%f}-{job}.json"
    files.create(store.spark, path, run.to_json().encode())
