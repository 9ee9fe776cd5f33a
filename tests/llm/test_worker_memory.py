"""Tests for returning freed worker memory to the operating system."""

import mmap
import platform
from pathlib import Path

import numpy as np
import pytest

from fundloom.llm.worker_memory import release_freed_memory


def resident_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="only glibc trims its heap"
)
def test_releases_fragmented_heap_memory_and_preserves_live_arrays():
    arrays = [np.full(100_000, 7, np.uint8) for _ in range(1000)]
    arrays = arrays[9::10]
    rss_before = resident_bytes()
    release_freed_memory()
    assert rss_before - resident_bytes() > 50_000_000
    assert all((array == 7).all() for array in arrays)
