"""Surrogate keys, hashed from business keys so they are deterministic across runs and tasks."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, sha2

KEY_SEPARATOR = "||"


def surrogate_key(id_column: str) -> Column:
    """Return the SHA-256 hex digest of an ID cast to string, or null if the ID is null."""
    return sha2(col(id_column).cast("string"), 256)


def composite_key(*columns: str) -> Column:
    """Return the SHA-256 hex digest of the concatenated columns. Nulls are skipped, so the key is never null."""
    key_parts = [col(column).cast("string") for column in columns]
    return sha2(concat_ws(KEY_SEPARATOR, *key_parts), 256)
