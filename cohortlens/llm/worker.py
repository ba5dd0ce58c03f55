"""Things that a worker process loads once and keeps for its later tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import Any


def kept(kind: str, source: str, load: Callable[[str], Any]) -> Any:
    """``load(source)``, done once per worker process; of each kind, the last one loaded is kept.

    Functions reach a worker by value and get fresh globals with every task, so
    nothing in this package outlives a task there.  The ``sys`` module does.
    """
    store = vars(sys).setdefault("_cohortlens_loaded", {})
    if store.get(kind, (None, None))[0] != source:
        store[kind] = (source, load(source))
    return store[kind][1]
