"""Root cause extraction and retry classification for Spark errors."""

from __future__ import annotations

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, IllegalArgumentException, PySparkException

# Matches a JVM "Caused by" line or a Python exception raised while processing a batch.
_CAUSE_PATTERN = re.compile(
    r"^(?:Caused by: (.+)|((?:\w+(?:\.\w+)+|\w+Error): .+))", re.MULTILINE
)


def is_retryable(error: BaseException) -> bool:
    """Return True for potentially transient storage or cluster failures. Invalid query plans are not retryable."""
    if isinstance(error, AnalysisException | IllegalArgumentException):
        return False
    return isinstance(error, OSError | Py4JJavaError | PySparkException) or bool(
        error.__cause__ and is_retryable(error.__cause__)
    )


def get_root_cause(error: Exception) -> str:
    """Return the root cause of a Spark error as a single line, without stack traces."""
    causes = _CAUSE_PATTERN.findall(str(error))
    return "".join(causes[-1]) if causes else str(error).partition("\n")[0]
