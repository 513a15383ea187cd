"""Helpers for testing streaming recovery: incremental input, a restart after each batch and one batch retry."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from gaitway.streaming.running import await_queries
from tests import odd_tables
from tests.builders import Inbox


def deliver_in_parts(
    base_dir: Path,
    table_name: str,
    start_job: Callable[[str, str], object],
    num_batches: int = 3,
) -> None:
    """Write an edge-case table in offset-ordered batches, running ``start_job(source, checkpoint)`` after each."""
    rows = sorted(
        odd_tables.build_tables()[table_name], key=lambda row: row["log_offset"]
    )
    inbox = Inbox(base_dir, table_name)
    checkpoint_dir = base_dir / "checkpoint"
    batch_size = -(-len(rows) // num_batches)
    for batch_index in range(num_batches):
        inbox.add(rows[batch_index * batch_size : (batch_index + 1) * batch_size])
        await_queries(start_job(inbox.path, str(checkpoint_dir)))
        if batch_index == 1:
            drop_last_commit(checkpoint_dir)


def drop_last_commit(checkpoint_dir: Path) -> None:
    """Delete each query's latest commit to simulate a crash between writing a batch's output and committing it."""
    for commits_dir in checkpoint_dir.glob("**/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
