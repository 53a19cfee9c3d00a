"""Reduce the memory footprint of reused Spark Python workers between tasks."""

import ctypes
import functools
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def releases_memory(task: Task) -> Task:
    """Wrap a ``mapInArrow`` function to release unused memory to the OS after each partition.

    Arrow's allocator and glibc both retain freed pages. An idle worker would otherwise keep about
    100 MB of them, which counts against its executor's memory in all later stages.
    """

    @functools.wraps(task)
    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (
            trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            trim(0)

    return wrapper
