"""Care for Spark's Python workers."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def give_back_memory() -> None:
    """Return the memory that this worker has freed to the system.

    Spark keeps workers for later stages, and what they hold on to counts
    against the executor's limit.  Does less where the C library can't trim.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)
