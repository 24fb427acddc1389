"""Lightweight job state persisted between runs, such as progress checkpoints."""

from __future__ import annotations

import json
import threading
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from copy import deepcopy

from varve.sources.filesystem import FileSystem

_WRITE_LOCK = threading.RLock()


class JsonStateFile:
    """A small JSON object in shared storage, read and written without running a Spark job.

    Writes alternate between two files, so an interrupted write leaves the previous version intact.
    """

    def __init__(self, files: FileSystem, path: str):
        self._files = files
        self._paths = [f"{path}.{slot}.json" for slot in (0, 1)]

    def read(self) -> dict:
        """Return the latest fully written state, or an empty dict if there is none."""
        with _WRITE_LOCK:
            return self._latest()["content"]

    def write(self, new_state: dict) -> None:
        """Replace the stored state, skipping the write if it is unchanged."""
        with self.edited() as state:
            state.clear()
            state.update(new_state)

    @contextmanager
    def edited(self) -> Iterator[dict]:
        """Yield a mutable copy of the state and persist any changes on successful exit."""
        with _WRITE_LOCK:
            latest = self._latest()
            state = deepcopy(latest["content"])
            next_version = latest["edition"] + 1
            yield state
            if state != latest["content"]:
                payload = json.dumps({"edition": next_version, "content": state})
                self._files.write_text(self._paths[next_version % 2], payload)

    def _latest(self) -> dict:
        versions = [{"edition": -1, "content": {}}]
        for path in filter(self._files.exists, self._paths):
            with suppress(json.JSONDecodeError):
                versions.append(json.loads(self._files.read_text(path)))
        return max(versions, key=lambda version: version["edition"])
