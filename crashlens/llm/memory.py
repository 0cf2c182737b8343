"""Python workers outlive their tasks; what they freed should not stay with them."""

from __future__ import annotations

import ctypes
import ctypes.util
from functools import lru_cache

import pyarrow as pa


@lru_cache(maxsize=1)
def _trim():
    """The C library's call that returns free memory to the system, where there is one."""
    name = ctypes.util.find_library("c")
    return getattr(ctypes.CDLL(name), "malloc_trim", None) if name else None


def release_memory() -> None:
    """Gives freed memory back to the system, so that workers that wait for tasks hold little."""
    pa.default_memory_pool().release_unused()
    if trim := _trim():
        trim(0)
