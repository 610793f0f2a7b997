"""Models that a Python worker keeps from one task to the next.

Spark reuses its workers, also for the next job.  A model is worth keeping for the
next task of the same stage, but several of them at once would fill an executor's
memory, so a worker holds one at a time.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable
from typing import Any

import pyarrow as pa

_held: tuple[Callable, tuple, Any] | None = None


def held_model(build: Callable, *arguments: Any) -> Any:
    """``build(*arguments)``, kept until a task of this worker asks for another model."""
    global _held
    if _held is None or _held[0] is not build or _held[1] != arguments:
        release_model()
        _held = (build, arguments, build(*arguments))
    return _held[2]


def release_model() -> None:
    """Drop the model that was kept, and give the memory that this one and earlier
    tasks have freed back to the system."""
    global _held
    _held = None
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
