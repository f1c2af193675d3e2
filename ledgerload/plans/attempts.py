"""Step-level retries for jobs. Spark already retries the tasks within a step."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from ledgerload.errors import LoadError

MAX_RETRIES = 2

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StepOutcome:
    """A step's attempt count and either its result or the error from its last attempt."""

    attempts: int
    result: Any = None
    error: Exception | None = None

    def unwrap(self) -> Any:
        """Return the result, or re-raise the error if the step failed."""
        if self.error is not None:
            raise self.error
        return self.result


class StepsFailedError(LoadError):
    """Raised when any independent step fails. ``outcomes`` holds every step's outcome by name."""

    def __init__(self, outcomes: Mapping[str, StepOutcome], log_id: int | None = None):
        failures = "; ".join(
            f"{name}: {o.error}" for name, o in outcomes.items() if o.error
        )
        super().__init__(
            failures if log_id is None else f"run {log_id} stays open: {failures}"
        )
        self.outcomes = outcomes
        self.log_id = log_id


def attempt(
    name: str, step: Callable[[], Any], retries: int = MAX_RETRIES
) -> StepOutcome:
    """Run a step, retrying up to ``retries`` times on failure."""
    for attempt_number in range(1, retries + 2):
        try:
            return StepOutcome(attempt_number, result=step())
        except Exception as error:
            logger.warning(
                "%s failed on attempt %d of %d: %s",
                name,
                attempt_number,
                retries + 1,
                error,
            )
            outcome = StepOutcome(attempt_number, error=error)
    return outcome


def run_steps_with_retries(
    spark: SparkSession,
    steps: Mapping[str, Callable[[], Any]],
    retries: int = MAX_RETRIES,
    log_id: int | None = None,
) -> dict[str, StepOutcome]:
    """Run independent steps concurrently, so small tables don't wait for large ones.

    A failed step does not cancel the others. Failures are raised only after all steps finish.
    """
    with ThreadPoolExecutor(max_workers=len(steps) or 1) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(spark)(attempt), name, step, retries
            )
            for name, step in steps.items()
        }
    outcomes = {name: future.result() for name, future in futures.items()}
    if errors := [outcome.error for outcome in outcomes.values() if outcome.error]:
        raise StepsFailedError(outcomes, log_id) from errors[0]
    return outcomes
