"""Test copying a source folder into the raw layer."""

import gzip
import os
from hashlib import sha256

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    get_file_mtimes,
    to_local_path,
    read_files,
    rows_of,
    write_files,
)
from tillhouse.plans.raw import land_all_files, land_changed_files
from tillhouse.sources.file_tasks import CHUNK_BYTES, Folder

FILES = {
    "a/b/c/d/deep.txt": b"deep",
    ".hidden": b"",
    "_notes/no text é.bin": bytes(range(256)),
    "packed.csv.gz": gzip.compress(b"stays packed"),
    "large.bin": b"0123456789" * (CHUNK_BYTES // 9),
}


def test_landing_copies_all_files_unchanged_and_deletes_nothing(lake, tmp_path):
    raw_dir = to_local_path(lake.raw_folder)
    write_files(raw_dir, {"gone.txt": b"kept", ".hidden": b"older and longer"})
    inventory_df = land_all_files(lake, write_files(tmp_path / "my source", FILES))

    expected_files = FILES | {"gone.txt": b"kept"}
    assert read_files(raw_dir) == expected_files
    expected_inventory = [
        (path, len(data), sha256(data).hexdigest(), path in FILES)
        for path, data in expected_files.items()
    ]
    assert rows_of(inventory_df) == sorted(expected_inventory)


def test_landing_detects_changes_by_content_only(lake, tmp_path):
    raw_dir = to_local_path(lake.raw_folder)
    source_dir = write_files(
        tmp_path / "source", {"same": "abc", "other": "abc", "new": "abc"}
    )
    write_files(raw_dir, {"same": "abc", "other": "abd"})
    for path in (raw_dir / "other", tmp_path / "source/other"):
        os.utime(path, (1e9, 1e9))
    mtimes_before = get_file_mtimes(raw_dir)

    first_run = rows_of(
        land_changed_files(lake, source_dir), "file_path", "action", "copied_bytes"
    )
    assert first_run == [
        ("new", "new", 3),
        ("other", "changed", 3),
        ("same", "unchanged", 0),
    ]
    assert read_files(raw_dir) == read_files(tmp_path / "source")
    mtimes_after = get_file_mtimes(raw_dir)
    assert mtimes_after[raw_dir / "same"] == mtimes_before[raw_dir / "same"]

    assert rows_of(land_changed_files(lake, source_dir), "copied_bytes") == [(0,)] * 3
    assert get_file_mtimes(raw_dir) == mtimes_after


def test_landing_raises_on_write_failure(lake, tmp_path):
    raw_dir = to_local_path(lake.raw_folder)
    write_files(raw_dir, {"taken/by a folder": "kept"})
    with pytest.raises(PySparkException):
        land_all_files(lake, write_files(tmp_path / "source", {"taken": "new"}))
    assert (raw_dir / "taken/by a folder").read_text() == "kept"


def test_interrupted_write_leaves_no_partial_file(tmp_path):
    def yield_chunk_then_exit():
        yield b"first half"
        raise SystemExit

    raw_dir = tmp_path / "raw"
    write_files(raw_dir, {"file": "earlier"})
    with pytest.raises(SystemExit):
        Folder(raw_dir.as_uri()).write("file", yield_chunk_then_exit())
    assert read_files(raw_dir) == {"file": b"earlier"}


def test_landing_raises_on_missing_source_folder(lake, tmp_path):
    with pytest.raises(FileNotFoundError):
        land_all_files(lake, str(tmp_path / "mistyped"))
