"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "42 ... 17",
    "İstanbul ÉCOLE école ǅ ß K",
    "no break no\x85break\x1cnul\x00inside",
    "😀 astral 𝒳 planes 😀 astral 𝒳 planes",
    "汉字没有空格" * 5,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row document _salt _salts _range _slice n_rows measures host dropped found earlier repeats cut best count rank
    size words target fingerprint keeper line_hash lines kept
""".split()


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate deterministic random text that is distinct for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abdegiklmnoprstu", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def create_docs_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, source])`` rows."""
    return create_df(
        spark,
        [(*row, "web")[:3] for row in rows],
        "doc_id long, text string, source string",
    )


def create_docs_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return create_docs_df(spark, enumerate(texts))


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.withColumns(
        {
            name: lit(name)
            for name in (*CONFLICTING_COLUMN_NAMES, "odd.name", *extra_columns)
        }
    )


def assert_columns_preserved(result_df: DataFrame, *extra_columns: str) -> None:
    columns = [*CONFLICTING_COLUMN_NAMES, "odd.name", *extra_columns]
    assert {
        tuple(row)
        for row in result_df.select(*[f"`{name}`" for name in columns]).collect()
    } == {tuple(columns)}


def read_rows(folder: Path, table: str) -> list[dict]:
    return pq.read_table(folder / f"{table}.parquet").to_pylist()


def write_corpus(
    folder: Path, documents: list[tuple], benchmark: list[tuple], pages: list[tuple]
) -> Path:
    """Write the corpus tables as Parquet. ``documents`` holds ``(doc_id, text, lang, source)`` tuples."""
    string_type, long_type = pa.string(), pa.int64()
    tables = {
        "documents": (
            [(*row, row[1] and len(row[1]) or None) for row in documents],
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
                "n_chars": long_type,
            },
        ),
        "benchmark": (benchmark, {"item_id": long_type, "text": string_type}),
        "pages": (
            pages,
            {"page_id": long_type, "url": string_type, "html": string_type},
        ),
    }
    for name, (rows, columns) in tables.items():
        records = [dict(zip(columns, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            folder / f"{name}.parquet",
        )
    return folder
