"""Per-file operations that run on executors. Content is streamed, so a file may be larger than memory.

Spark's built-in file sources skip hidden and empty files and cannot control output file names, so
this module uses Arrow's file systems. It is serialized with the tasks and must not import the
rest of the library.
"""

import codecs
import hashlib
import io
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs

CHUNK_BYTES = 8 << 20


class Folder:
    """A folder on any storage backend, with its files addressed by relative path."""

    def __init__(self, uri: str):
        self._files, root = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
        self._prefix = root.rstrip("/") + "/"
        self._drafts = posixpath.join(posixpath.dirname(root.rstrip("/")), "_drafts")
        self._known_folders: set[str] = set()

    def entries(self, path: str, recursive: bool) -> Iterator[dict]:
        """Yield the files and folders under ``path``, or nothing if it is not a folder."""
        if self._files.get_file_info(self._prefix + path).type != fs.FileType.Directory:
            return
        for info in self._files.get_file_info(
            fs.FileSelector(self._prefix + path, recursive=recursive)
        ):
            yield {
                "file_path": info.path.removeprefix(self._prefix),
                "is_folder": info.type == fs.FileType.Directory,
                "size_bytes": info.size,
                "modified_ns": info.mtime_ns,
            }

    def size(self, path: str) -> int | None:
        return self._files.get_file_info(self._prefix + path).size

    def open(self, path: str) -> io.BufferedReader:
        return io.BufferedReader(
            self._files.open_input_stream(self._prefix + path, compression=None)
        )

    def chunks(self, path: str) -> Iterator[bytes]:
        with self.open(path) as stream:
            while chunk := stream.read(CHUNK_BYTES):
                yield chunk

    def read_range(self, path: str, start: int, end: int) -> bytes:
        with self._files.open_input_file(self._prefix + path) as file:
            return file.read_at(end - start, start)

    def write(self, path: str, chunks: Iterable[bytes]) -> None:
        """Stage a file in a sibling folder and move it into place, so even a lost task leaves no partial target."""
        target = self._prefix + path
        for parent in {posixpath.dirname(target), self._drafts} - self._known_folders:
            self._files.create_dir(parent, recursive=True)
            self._known_folders.add(parent)
        if (
            self._files.type_name == "hdfs"
            and self._files.get_file_info(target).is_file
        ):
            # HDFS cannot rename over an existing file.
            self._write_in_place(target, chunks)
            return
        staging_path = f"{self._drafts}/{uuid.uuid4().hex}"
        try:
            self._write_in_place(staging_path, chunks)
            self._files.move(staging_path, target)
        except OSError:
            if self._files.get_file_info(staging_path).is_file:
                self._files.delete_file(staging_path)
            raise

    def _write_in_place(self, target: str, chunks: Iterable[bytes]) -> None:
        with self._files.open_output_stream(target, compression=None) as stream:
            for chunk in chunks:
                stream.write(chunk)


class Fingerprint:
    """Incrementally computes the size and SHA-256 of a stream of chunks."""

    def __init__(self):
        self._size = 0
        self._digest = hashlib.sha256()

    def add(self, chunk: bytes) -> bytes:
        self._size += len(chunk)
        self._digest.update(chunk)
        return chunk

    def columns(self) -> dict:
        return {"size_bytes": self._size, "sha256": self._digest.hexdigest()}


def list_one_level(entry: dict, folder: Folder) -> Iterable[dict]:
    return (
        folder.entries(entry["file_path"], recursive=False)
        if entry["is_folder"]
        else [entry]
    )


def list_all_levels(entry: dict, folder: Folder) -> Iterable[dict]:
    return (
        folder.entries(entry["file_path"], recursive=True)
        if entry["is_folder"]
        else [entry]
    )


def hash_file(file: dict, folder: Folder) -> Iterable[dict]:
    fingerprint = Fingerprint()
    for chunk in folder.chunks(file["file_path"]):
        fingerprint.add(chunk)
    return [file | fingerprint.columns()]


def copy_file(file: dict, source: Folder, target: Folder) -> Iterable[dict]:
    fingerprint = Fingerprint()
    target.write(
        file["file_path"], map(fingerprint.add, source.chunks(file["file_path"]))
    )
    return [file | fingerprint.columns()]


def unpack_file(file: dict, target: Folder) -> Iterable[dict]:
    target.write(file["file_path"], [file["file_bytes"]])
    return []


def read_header(file: dict, folder: Folder) -> Iterable[dict]:
    """Add ``header``: the first non-blank line without its BOM and trailing LF, or null if there is none."""
    with folder.open(file["file_path"]) as stream:
        for line_number, raw_line in enumerate(stream):
            line = raw_line.removesuffix(b"\n")
            if line_number == 0:
                line = line.removeprefix(codecs.BOM_UTF8)
            if line.removesuffix(b"\r").strip(b" "):
                return [file | {"header": line.decode(errors="replace")}]
    return [file | {"header": None}]


def run_on_batches(
    task: Callable[..., Iterable[dict]],
    uris: list[str],
    schema: pa.Schema,
    batch_rows: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Call ``task`` with each row and the opened folders, and yield its output rows as record batches."""
    folders = [Folder(uri) for uri in uris]
    rows = (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(batch.num_rows)
    )
    results = (result for row in rows for result in task(row, *folders))
    while output_rows := list(islice(results, batch_rows)):
        yield pa.RecordBatch.from_pylist(output_rows, schema)
