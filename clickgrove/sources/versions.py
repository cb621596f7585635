"""Numbered, immutable versions of a stored artifact, such as a table or a model."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from clickgrove.sources.files import SharedPath


@dataclass(frozen=True)
class Version:
    number: int
    data_uri: str
    note: Mapping[str, Any]


@dataclass(frozen=True)
class VersionedFolder:
    """An append-only directory of versions. Concurrent writers are not supported.

    Data is written to a new subdirectory and committed by a manifest under ``versions/`` that points to it.
    Interrupted writes are therefore never visible, and readers of older versions are unaffected.
    """

    folder: SharedPath

    @property
    def entries(self) -> SharedPath:
        """The manifest directory, with one JSON file per version holding its ``note`` metadata."""
        return self.folder / "versions"

    def numbers(self) -> range:
        """Return the version numbers, contiguous from 1. Uses binary search, as a stream may commit many versions."""
        upper = 1
        while self._entry(upper).exists():
            upper *= 2
        return range(
            1,
            bisect_left(
                range(upper),
                True,
                upper // 2 + 1,
                key=lambda n: not self._entry(n).exists(),
            ),
        )

    def get(self, number: int) -> Version:
        manifest = self._entry(number).read_json()
        return Version(number, (self.folder / manifest["data"]).uri, manifest["note"])

    def latest(self) -> Version | None:
        numbers = self.numbers()
        return self.get(numbers[-1]) if numbers else None

    def add(
        self, write_fn: Callable[[str], None], metadata: Mapping[str, Any]
    ) -> Version:
        """Call ``write_fn`` on a new directory and commit it as the next version. The call may add to ``metadata``."""
        number = len(self.numbers()) + 1
        data_path = f"data/{number}-{uuid.uuid4().hex[:12]}"
        write_fn((self.folder / data_path).uri)
        self._entry(number).write_json({"data": data_path, "note": metadata})
        return Version(number, (self.folder / data_path).uri, metadata)

    def _entry(self, number: int) -> SharedPath:
        return self.entries / f"{number}.json"
