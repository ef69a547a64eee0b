"""File system helpers for small-file operations that Spark's readers and writers do not provide."""

import os
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from fairtally.workspace import get_shared_folder


class Folder:
    """A folder on any Hadoop-compatible file system. All names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._to_path(root)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        # Qualify relative paths, which a catalog or an external reader would resolve differently.
        self.root = (
            root.rstrip("/")
            if path.isAbsolute()
            else self._files.makeQualified(path).toString()
        )

    def locate(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def children(self, name: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._path(name))
        )

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file. If two writers race, one gets ``FileExistsError``.

        This holds on mounted file systems and wherever a rename atomically fails on an existing target, as on HDFS.
        Where a rename is implemented as a copy, as on S3, two concurrent writers can both succeed.
        """
        with self._draft(name, text) as (temp_path, target_path):
            if self._is_mounted:
                # A POSIX rename would overwrite an existing target, whereas a hard link fails.
                os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
            elif self._files.exists(target_path) or not self._files.rename(
                temp_path, target_path
            ):
                raise FileExistsError(self.locate(name))

    def update_text(self, name: str, text: str) -> None:
        """Create or overwrite a small text file. The write is atomic on mounted file systems and object stores.

        On HDFS, a reader may briefly see an empty file.
        """
        if self.exists(name) and self.read_text(name) == text:
            return
        if self._is_mounted:
            with self._draft(name, text) as (temp_path, target_path):
                os.replace(temp_path.toUri().getPath(), target_path.toUri().getPath())
        else:
            self._write(self._path(name), text)

    def remove(self, name: str) -> None:
        """Recursively delete a subfolder. Use only on uniquely named folders that the caller created in this run."""
        self._files.delete(self._path(name), True)

    @property
    def _is_mounted(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    @contextmanager
    def _draft(self, name: str, text: str) -> Iterator[tuple]:
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        try:
            self._write(temp_path, text)
            yield temp_path, self._path(name)
        finally:
            self._files.delete(temp_path, False)

    def _write(self, path, text: str) -> None:
        with closing(self._files.create(path)) as stream:
            stream.write(text.encode())

    def _path(self, name: str):
        return self._to_path(self.locate(name))


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[Folder]:
    """Yield a uniquely named folder on shared storage for temporary tables, and delete it on exit."""
    shared_folder = Folder(spark, get_shared_folder(spark))
    name = f"{purpose}-{uuid.uuid4().hex}"
    try:
        yield Folder(spark, shared_folder.locate(name))
    finally:
        shared_folder.remove(name)
