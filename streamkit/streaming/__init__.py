"""Running streaming queries: triggers, progress locations and result tables."""

from streamkit.streaming.run import (
    AVAILABLE_NOW,
    Trigger,
    read_latest_snapshot,
    run_append,
    run_complete,
    run_foreach_batch,
    start_append,
    start_complete,
)

__all__ = [
    "AVAILABLE_NOW",
    "Trigger",
    "read_latest_snapshot",
    "run_append",
    "run_complete",
    "run_foreach_batch",
    "start_append",
    "start_complete",
]
