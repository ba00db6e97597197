"""File system helpers built on the Hadoop FileSystem API, so that they work on any cluster file system."""

import posixpath
import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory, identified by a path or URI."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = uri
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(uri)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, posixpath.join(self.uri, name))

    def qualified(self) -> str:
        """Return the fully qualified URI, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def overlaps(self, other: "Location") -> bool:
        """Return whether the two locations are equal or one contains the other."""
        self_uri, other_uri = (
            location.qualified().rstrip("/") + "/" for location in (self, other)
        )
        return self_uri.startswith(other_uri) or other_uri.startswith(self_uri)

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths under this directory that match a glob pattern."""
        matches = self._files.globStatus((self / pattern)._path) or []
        return [status.getPath().getName() for status in matches]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty marker file."""
        self._files.createNewFile(self._path)

    def write_bytes(self, content: bytes) -> None:
        """Write a small file. Fails if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self) -> bytes:
        """Read the contents of a small file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")


class ScratchFolder(Location):
    """A uniquely named temporary directory under `parent`, deleted by `remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, posixpath.join(parent, f"{label}-{uuid.uuid4().hex}"))
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)
