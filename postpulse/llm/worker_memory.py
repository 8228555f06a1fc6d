"""What Python workers keep between tasks.

Workers live on after a task, beside those of later steps. A table that takes
long to load is worth keeping while a step runs, but not once a worker needs
another one.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from functools import wraps

import pyarrow as pa

_kept: dict[tuple, object] = {}


def kept_alone(load: Callable) -> Callable:
    """Keep the result of ``load`` until any function marked like this loads something else."""
    @wraps(load)
    def get(*args):
        place = (load.__module__, load.__qualname__, *args)
        if place not in _kept:
            _kept.clear()
            give_back()
            _kept[place] = load(*args)
        return _kept[place]

    return get


def forget() -> None:
    """Drop what is kept, for jobs whose other steps need the memory more than the next task needs the time to load it."""
    _kept.clear()
    give_back()


def give_back() -> None:
    """Return freed memory to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
