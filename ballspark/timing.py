"""Timing utilities. Durations go to the ``ballspark`` logger so that result tables stay deterministic."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

log = logging.getLogger("ballspark")


@dataclass
class ElapsedTime:
    """Wall-clock duration of a step, set when the step completes."""

    seconds: float = 0.0


@contextmanager
def timed(step: str) -> Iterator[ElapsedTime]:
    """Log how long the enclosed step takes."""
    elapsed = ElapsedTime()
    start = time.perf_counter()
    yield elapsed
    elapsed.seconds = time.perf_counter() - start
    log.info("%s took %.3f s", step, elapsed.seconds)
