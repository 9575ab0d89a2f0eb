"""Access folders and small control files using the session's Hadoop file systems and credentials."""

import json
import uuid
from collections.abc import Iterator
from contextlib import suppress
from typing import Any, Self
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Location:
    """A path on any file system that Spark can read. Paths without a scheme use the default file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        unqualified = self._hadoop("Path")(path)
        self._files = unqualified.getFileSystem(self._settings)
        self._path = self._files.makeQualified(unqualified)

    @property
    def qualified(self) -> str:
        """The absolute path with its scheme, as expected by Spark's readers and writers."""
        return self._path.toString()

    @property
    def uri(self) -> str:
        """The absolute path as a percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    @property
    def modified_ns(self) -> int:
        """The file's modification time in nanoseconds, according to the storage system's clock."""
        return self._files.getFileStatus(self._path).getModificationTime() * 10**6

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isDirectory()

    def require_folder(self) -> str:
        """Return the qualified path. Raise if it is not a folder, so a typo isn't mistaken for an empty folder."""
        if not self.is_folder():
            raise FileNotFoundError(f"no folder at {self.qualified}")
        return self.qualified

    def names(self) -> Iterator[str]:
        """List the names of the data files or partitions directly inside a table's folder, if it exists."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return (name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, path: str) -> None:
        """Rename this location to ``path``. Raise if the target exists, to avoid overwriting data."""
        target = Location(self._spark, path)
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.qualified} to {target.qualified}")

    def read_json(self) -> Any:
        """Return the file's parsed JSON, or ``None`` if the file does not exist."""
        if self.exists():
            return json.loads(self._read(self._path))
        # Some file systems delete the target before renaming. A crash in between leaves only the complete temp file.
        if self._files.exists(self._draft):
            with suppress(ValueError):
                content = json.loads(self._read(self._draft))
                self._files.rename(self._draft, self._path)
                return content
        return None

    def write_json(self, content: Any) -> None:
        """Replace the file atomically, so that a crash leaves either the old content or the new."""
        stream = self._files.create(self._draft, True)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()
        rename_option = self._hadoop("Options$Rename")
        overwrite = self._spark.sparkContext._gateway.new_array(rename_option, 1)
        overwrite[0] = rename_option.OVERWRITE
        context = self._hadoop("FileContext").getFileContext(
            self._path.toUri(), self._settings
        )
        context.rename(self._draft, self._path, overwrite)

    @property
    def _draft(self):
        return self._path.suffix(".draft")

    def _read(self, path) -> bytes:
        stream = self._files.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def _hadoop(self, class_name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{class_name}")


class TempFolder(Location):
    """A uniquely named temporary folder. It holds no pre-existing data, so it is the only deletable location."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def new_path(self) -> str:
        """Return a new, unique path inside the folder."""
        return f"{self.qualified}/{uuid.uuid4().hex}"

    def discard(self) -> None:
        self._files.delete(self._path, True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.discard()


def get_schema_location(spark: SparkSession, schema: str) -> str:
    """Return the qualified storage path of a catalog schema."""
    uri = dict(spark.sql(f"DESCRIBE SCHEMA {schema}").collect())["Location"]
    return Location(spark, unquote(uri)).qualified
