"""Executor-side functions that process one byte range of a large JSON array.

These only count quotes and brackets; they do not parse JSON. The module is pickled by value with the
tasks and must not import the rest of the library.
"""

from collections.abc import Iterable

import numpy as np

_NESTING_DELTAS = np.zeros(256, np.int8)
_NESTING_DELTAS[list(b"[{")] = 1
_NESTING_DELTAS[list(b"]}")] = -1


def summarize_block(block: dict, folder) -> Iterable[dict]:
    """Compute the block's quote parity and its net depth change when starting outside or inside a string."""
    byte_values, odd_quote_mask = _read_block(block, folder)
    depth_deltas = _NESTING_DELTAS[byte_values]
    summary = {
        "odd_quotes": bool(odd_quote_mask[-1]),
        "descent_from_outside": int(depth_deltas[~odd_quote_mask].sum()),
        "descent_from_inside": int(depth_deltas[odd_quote_mask].sum()),
    }
    return [block | summary]


def find_cut(block: dict, folder) -> Iterable[dict]:
    """Find the file offset of the block's first top-level comma, if any."""
    byte_values, odd_quote_mask = _read_block(block, folder)
    outside_strings = odd_quote_mask == block["inside_string"]
    relative_depth = np.cumsum(
        _NESTING_DELTAS[byte_values] * outside_strings, dtype=np.int32
    )
    comma_offsets = np.flatnonzero(
        (byte_values == ord(","))
        & outside_strings
        & (relative_depth == 1 - block["depth"])
    )
    return [
        block | {"cut": block["start"] + int(offset)} for offset in comma_offsets[:1]
    ]


def read_piece(piece: dict, folder) -> Iterable[dict]:
    """Read a chunk's bytes, replacing the commas at its split points with brackets."""
    content = folder.read_range(piece["file_path"], piece["start"], piece["end"])
    if piece["is_cut"]:
        content = b"[" + content[1:]
    if piece["end"] < piece["size_bytes"]:
        content += b"]"
    return [piece | {"content": content}]


def _read_block(block: dict, folder) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's bytes with escaped quotes blanked, and a mask of where the running quote count is odd."""
    content = folder.read_range(block["file_path"], block["start"], block["end"])
    if _is_escaped(folder, block["file_path"], block["start"]):
        content = b" " + content[1:]
    byte_values = np.frombuffer(
        content.replace(b"\\\\", b"  ").replace(b'\\"', b"  "), np.uint8
    )
    return byte_values, np.logical_xor.accumulate(byte_values == ord('"'))


def _is_escaped(folder, path: str, position: int) -> bool:
    """Return whether the byte at ``position`` directly follows an odd number of backslashes."""
    lookback_bytes = 64
    while True:
        preceding = folder.read_range(path, max(position - lookback_bytes, 0), position)
        backslash_count = len(preceding) - len(preceding.rstrip(b"\\"))
        if backslash_count < lookback_bytes:
            return backslash_count % 2 == 1
        lookback_bytes *= 2
