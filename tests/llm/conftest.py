from collections.abc import Callable
from functools import partial
from pathlib import Path

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, write_corpus
from tillhouse.session import run_concurrently


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> Path:
    footer = "All Rights Reserved, Élan Ltd."
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[f"{generate_text(seed)}\n {footer}\r" for seed in range(4)],
        f"{footer.upper()}\n{footer}\n{footer}",
        *[generate_text(9)] * 3,
        f"{generate_text(10, 30)} {generate_text(100, 20).upper()}, {generate_text(11, 30)}",
        generate_text(12, 30_000),
    ]
    documents = [
        (
            index - 5,
            text,
            [None, "aa", "bb"][index % 3],
            [None, "b", "B", "é", ""][index % 5],
        )
        for index, text in enumerate(texts)
    ]
    benchmark = [
        (10, generate_text(100, 20)),
        (9, generate_text(100, 15)),
        (9, "astral 𝒳"),
        (None, "42 17"),
        (3, None),
        (4, "?!"),
    ]
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "u", "<p>a &amp; 😀"),
        (4, "u", "<![x]>"),
        (5, "u", "<nav>only</nav>"),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), documents, benchmark, pages
    )


@pytest.fixture(scope="session")
def on_each_corpus(spark, data_dir, odd_corpus, tmp_path_factory) -> Callable:
    """Return a runner that calls ``check(folder)`` concurrently on standard, edge-case and empty corpora."""
    folders = [
        data_dir / "sf0.01",
        odd_corpus,
        write_corpus(tmp_path_factory.mktemp("no_corpus"), [], [], []),
    ]
    return lambda check: run_concurrently(
        spark, *[partial(check, folder) for folder in folders]
    )
