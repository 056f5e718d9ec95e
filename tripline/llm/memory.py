"""Utilities for releasing Python worker memory when a task finishes.

Spark reuses Python workers, and their allocators retain memory freed by earlier tasks. Unless it is
released, every worker stays at its peak usage across all pipeline stages, even while idle.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def release_memory() -> None:
    """Release unused memory from the Arrow and libc allocators to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def releasing(task: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """Wrap a ``mapInArrow`` function to release memory after its last batch."""

    def wrapper(batches: Batches) -> Batches:
        yield from task(batches)
        release_memory()

    return wrapper
