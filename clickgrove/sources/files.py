"""Read and write small metadata files on any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A write-once path on a Hadoop file system. It can be read and created, but never overwritten."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self, prefix: str) -> list[str]:
        """List the names in this directory that start with ``prefix``."""
        file_system, path = self._resolve()
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return [name for name in names if name.startswith(prefix)]

    def make_folder(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def create(self, write_fn: Callable[[SharedPath], None]) -> None:
        """Call ``write_fn`` on a hidden staging path, then rename it into place so readers see no partial write."""
        staging_path = (
            SharedPath(self.spark, self.uri.rpartition("/")[0])
            / f".draft-{uuid.uuid4().hex}"
        )
        write_fn(staging_path)
        staging_path.move_to(self)

    def move_to(self, target: SharedPath) -> None:
        file_system, path = target._resolve()
        if file_system.exists(path) or not file_system.rename(self._resolve()[1], path):
            raise FileExistsError(
                f"{target.uri} exists already; is another job writing here?"
            )

    def moves_folders_at_once(self) -> bool:
        """Return whether directory renames under this path are known to be atomic. Object stores move file by file."""
        file_system, path = self._resolve()
        return file_system.resolvePath(path).toUri().getScheme() in ("file", "hdfs")

    def write_new(self, content: bytes) -> None:
        self.create(lambda staging_path: staging_path._write(content))

    def write_json(self, value: Any) -> None:
        self.write_new(json.dumps(value).encode())

    def read_json(self) -> Any:
        file_system, path = self._resolve()
        with closing(file_system.open(path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def read_or_create_json(self, default_factory: Callable[[], Any]) -> Any:
        """Read this JSON file, first creating it from ``default_factory`` if it does not exist."""
        if not self.exists():
            self.write_json(default_factory())
        return self.read_json()

    def _write(self, content: bytes) -> None:
        file_system, path = self._resolve()
        with closing(file_system.create(path, False)) as stream:
            stream.write(content)

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
