"""Release a Python worker's freed memory to the operating system.

Spark reuses Python workers, and their allocators retain freed memory. Without an explicit release,
each worker, busy or idle, holds the sum of Arrow's and NumPy's peak usage for the lifetime of its
executor. This memory is off-heap but still counts towards the executor's memory limit.
"""

import ctypes
import sys

import pyarrow as pa


def release_freed_memory() -> None:
    """Release unused pages from Arrow's memory pool and, if libc supports it, from ``malloc``."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))
