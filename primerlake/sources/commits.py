"""Atomic commits of multiple verified snapshots.

A small manifest maps each target day partition to its staging directory. Writing the manifest is
the commit point: readers then resolve paths through it, even while directories are being moved.
If the writer crashes, the next writer of these tables completes the remaining moves.
Replaced partitions are archived under `controle/replaced` and can be restored from there.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from threading import RLock

from primerlake.sources.files import FileSystemClient
from primerlake.sources.layout import CONTROL

SUCCESS_MARKER = "_SUCCESS"

_commit_lock = RLock()


class CommitLog:
    """Manages commit manifests for the lake at `root`. Manifest paths are relative to `root`."""

    def __init__(self, fs: FileSystemClient, root: str):
        self._files = fs
        self._root = root
        self._control = f"{root}/{CONTROL.name}"
        self._pending = f"{self._control}/commits/pending"

    def staging_for(self, path: str) -> str:
        """Return a unique staging path for `path` that is not visible to readers."""
        return f"{self._control}/staged/{uuid.uuid4().hex}/{self._relative(path)}"

    def set_aside(self, *paths: str) -> None:
        """Move `paths` from their tables to the archive, skipping any that do not exist."""
        archive_dir = f"{self._control}/replaced/{uuid.uuid4().hex}"
        for path in filter(self._files.exists, paths):
            self._files.move(path, f"{archive_dir}/{self._relative(path)}")

    def commit(self, staged_by_target: Mapping[str, str]) -> None:
        """Atomically publish the staged snapshots to their target day partitions."""
        for target, staged in staged_by_target.items():
            if staged != target:
                self._files.touch(f"{staged}/{SUCCESS_MARKER}")
        if len(staged_by_target) <= 1 and all(
            target == staged for target, staged in staged_by_target.items()
        ):
            self._put_in_place(staged_by_target)
            return
        manifest = {
            self._relative(target): self._relative(staged)
            for target, staged in staged_by_target.items()
        }
        manifest_name = f"{uuid.uuid4().hex}.json"
        with _commit_lock:
            self._files.write_text(
                f"{self._pending}/{manifest_name}", json.dumps(manifest)
            )
            self._finish(manifest_name, staged_by_target)

    def under_way(self, table_path: str) -> dict[str, str]:
        """Map the table's partitions in pending commits to their new snapshots' current paths."""
        return {
            target: staged if self._files.exists(staged) else target
            for staged_by_target in self._records(table_path).values()
            for target, staged in staged_by_target.items()
            if target.startswith(f"{table_path}/")
        }

    def recover(self, table_path: str) -> None:
        """Complete any interrupted commits that involve this table."""
        with _commit_lock:
            for manifest_name, staged_by_target in self._records(table_path).items():
                self._finish(manifest_name, staged_by_target)

    def _records(self, table_path: str) -> dict[str, dict[str, str]]:
        pending_commits = {}
        with _commit_lock:
            for manifest_name in self._files.find(self._pending, "*.json"):
                manifest = json.loads(
                    self._files.read_text(f"{self._pending}/{manifest_name}") or "{}"
                )
                staged_by_target = {
                    f"{self._root}/{dst}": f"{self._root}/{src}"
                    for dst, src in manifest.items()
                }
                if any(
                    target.startswith(f"{table_path}/") for target in staged_by_target
                ):
                    pending_commits[manifest_name] = staged_by_target
        return pending_commits

    def _finish(self, manifest_name: str, staged_by_target: Mapping[str, str]) -> None:
        self._put_in_place(staged_by_target)
        self._files.move(
            f"{self._pending}/{manifest_name}",
            f"{self._control}/commits/done/{manifest_name}",
        )

    def _put_in_place(self, staged_by_target: Mapping[str, str]) -> None:
        for target, staged in staged_by_target.items():
            if staged == target:
                self._files.touch(f"{target}/{SUCCESS_MARKER}")
            elif self._files.exists(staged):
                self.set_aside(target)
                self._files.move(staged, target)

    def _relative(self, path: str) -> str:
        return path.removeprefix(f"{self._root}/")
