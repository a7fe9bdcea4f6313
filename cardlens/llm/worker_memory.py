"""Give memory back after a task or a fit: Python processes live on and serve the next stage."""

from __future__ import annotations

import ctypes
import gc

import pyarrow as pa


def release_memory() -> None:
    """Return what earlier batches left unused to the operating system."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:  # only the GNU C library keeps freed memory back and offers this
        trim(0)
