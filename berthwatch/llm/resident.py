"""The one large lookup that a Python worker keeps between tasks."""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable
from typing import Any

_kept: dict[Hashable, Any] = {}


def resident(key: Hashable, build: Callable[[], Any]) -> Any:
    """The object kept under `key`; building a new one drops the one kept before.

    Workers outlive the jobs they serve, so lookups of several operators would
    otherwise pile up in an executor's memory.
    """
    if key not in _kept:
        _kept.clear()
        gc.collect()  # lookups may hold cycles
        _kept[key] = build()
    return _kept[key]
