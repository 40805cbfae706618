"""File and folder operations through the same Hadoop file system that Spark uses for a path."""

import re
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


def escaped(path: "Location | str") -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


class Location:
    """A file or folder on any file system that the session can access. `location / name` returns a child path."""

    def __init__(
        self, spark: SparkSession, path: str, parent: "Location | None" = None
    ):
        self.spark = spark
        if parent:
            self._fs = parent._fs
            self.uri = f"{parent.uri}/{path}"
        else:
            hadoop_path = self._class("org.apache.hadoop.fs.Path")(str(path))
            self._fs = hadoop_path.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            )
            self.uri = self._fs.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, name, parent=self)

    def __str__(self) -> str:
        return self.uri

    def parent(self) -> "Location":
        parent_location = Location(self.spark, "", parent=self)
        parent_location.uri = self.uri.rsplit("/", 1)[0]
        return parent_location

    def as_pattern(self) -> str:
        """Return a glob matching only this path. Unlike a literal path, streams accept it even if it does not exist."""
        folder, name = escaped(self).rsplit("/", 1)
        return f"{folder}/{{{name}}}"

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        return self._names(self._fs.listStatus(self._path)) if self.exists() else []

    def names_matching(self, pattern: str) -> list[str]:
        """Return the sorted entry names in this folder that match a glob such as `*.csv`."""
        glob_filter = self._class("org.apache.hadoop.fs.GlobFilter")(pattern)
        return (
            self._names(self._fs.listStatus(self._path, glob_filter))
            if self.exists()
            else []
        )

    def resolved(self) -> str:
        """Return this path's URI on the underlying file system, resolving any ViewFs mount."""
        if not self.uri.startswith("viewfs:"):
            return self.uri
        if self.exists():
            return self._fs.resolvePath(self._path).toString()
        return f"{self.parent().resolved()}/{self.uri.rsplit('/', 1)[1]}"

    def settings(self, prefix: str) -> dict[str, str]:
        """Return the session's Hadoop properties that start with `prefix`, with the prefix stripped from the keys."""
        return dict(
            self.spark._jsparkSession.sessionState()
            .newHadoopConf()
            .getPropsWithPrefix(prefix)
        )

    def set_modified(self, epoch_millis: int) -> None:
        self._fs.setTimes(self._path, epoch_millis, -1)

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_bytes(self, content: bytes) -> None:
        """Create a small file, which must not exist yet."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def draft(self) -> "Draft":
        """Return a unique staging path in this folder. Its leading underscore hides it from Spark's readers."""
        return Draft(self, "_draft")

    def _names(self, statuses) -> list[str]:
        # Concatenate the paths in the JVM to avoid one Py4J call per entry.
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            self._class("scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return sorted(
            path.rsplit("/", 1)[1] for path in joined_paths.split("\n") if path
        )

    @cached_property
    def _path(self):
        return self._class("org.apache.hadoop.fs.Path")(self.uri)

    def _class(self, name: str):
        return getattr(self.spark._jvm, name)


class Draft(Location):
    """A uniquely named staging path owned by this run. It is the only kind of `Location` that can be deleted."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(parent.spark, self.name, parent)

    def part(self, name: str) -> "Draft":
        """Return a child of this staging path that can be published independently."""
        child = Draft(self, name)
        child.name, child.uri = name, f"{self.uri}/{name}"
        return child

    def publish_as(self, target: Location) -> bool:
        """Commit to `target` with a single rename. If it already exists, discard the staged data and return False."""
        if not target.exists() and self._fs.rename(self._path, target._path):
            return True
        if not target.exists():
            raise OSError(f"Could not rename {self} to {target}.")
        self.discard()
        return False

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, *error) -> None:
        self.discard()

    def discard(self) -> None:
        self._fs.delete(self._path, True)

    def discard_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
