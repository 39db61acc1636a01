"""Python workers that return freed memory to the machine.

Spark keeps Python workers for later tasks.  What a task has freed stays with its worker
unless it is handed back, and the workers of a few stages would fill an executor.
"""

from __future__ import annotations

import ctypes
import time
from functools import wraps

import pyarrow as pa

#: Seconds between two returns of memory while small groups follow each other.
PAUSE = 0.5

_last = 0.0


def return_freed_memory() -> None:
    global _last
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # other C libraries lack it
    if trim:
        trim(0)
    _last = time.monotonic()


def return_now_and_then() -> None:
    if time.monotonic() - _last > PAUSE:
        return_freed_memory()


def lean(function):
    """A function over batches that returns freed memory once it has read them all."""
    @wraps(function)
    def run(batches):
        try:
            yield from function(batches)
        finally:
            return_freed_memory()
    return run


def lean_groups(function):
    """A function over one group that returns freed memory every now and then."""
    @wraps(function)
    def run(group):
        result = function(group)
        return_now_and_then()
        return result
    return run
