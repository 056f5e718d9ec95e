"""Retry steps after transient failures, with a separate retry budget for each month."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from tripline.errors import is_retryable, get_root_cause
from tripline.sources.months import FILE_SUFFIX, Month

logger = logging.getLogger(__name__)

Step = Callable[[Sequence[Month]], object]


class Failure(NamedTuple):
    """A failed attempt, numbered from 1. ``month`` is None if a batch failure cannot be attributed to a month."""

    month: Month | None
    attempt: int
    error: str


@dataclass(frozen=True)
class Retries:
    """Maximum retries per month after the first attempt, and the delay before each retry."""

    count: int = 2
    delay: timedelta = timedelta(minutes=5)

    def __post_init__(self) -> None:
        if self.count < 0 or self.delay < timedelta(0):
            raise ValueError(f"neither retries nor their delay can be negative: {self}")

    def run(self, step: Step, months: Sequence[Month]) -> list[Failure]:
        """Run an idempotent step for the given months, batched where possible, and return all failures.

        Unaffected months proceed immediately. Failed months are retried as a batch after the delay.
        """
        failures: list[Failure] = []
        for attempt in range(1, self.count + 2):
            if months and attempt > 1:
                time.sleep(self.delay.total_seconds())
            attempt_failures = _attempt_step(step, months, attempt)
            failures += attempt_failures
            months = [failure.month for failure in attempt_failures if failure.month]
        return failures

    def gives_up_after(self, failure: Failure) -> bool:
        """Return whether the failure exhausts its month's retries."""
        return failure.month is not None and failure.attempt > self.count


def _error_mentions_month(month: Month, error: Exception) -> bool:
    """Return whether the error mentions the month's source file or one of its partition directories."""
    return any(
        path in get_root_cause(error)
        for path in (f"load_month={month.label}", month.label + FILE_SUFFIX)
    )


def _attempt_step(step: Step, months: Sequence[Month], attempt: int) -> list[Failure]:
    if not months:
        return []
    try:
        step(months)
        return []
    except Exception as error:
        if not is_retryable(error):
            raise
        cause = get_root_cause(error)
        failed_months = [
            month
            for month in months
            if len(months) == 1 or _error_mentions_month(month, error)
        ]
    logger.warning(
        "attempt %d failed for %s: %s",
        attempt,
        [month.label for month in failed_months or months],
        cause,
    )
    remaining_months = [month for month in months if month not in failed_months]
    batches = (
        [remaining_months] if failed_months else [[month] for month in remaining_months]
    )
    failures = [Failure(month, attempt, cause) for month in failed_months or [None]]
    return failures + [
        failure for batch in batches for failure in _attempt_step(step, batch, attempt)
    ]
