"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

A text-to-tag ratio is computed for each line, excluding link text and boilerplate identified from the markup. The
ratios are smoothed with a Gaussian kernel and split into a low and a high cluster, with the high cluster marking the
content. Smoothing blurs the content boundaries, so the region is then snapped to the element that contains most of
that cluster, which also recovers headings and short paragraphs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillhouse.llm.documents import sanitize_text
from tillhouse.llm.html_layout import Layout
from tillhouse.llm.html_lines import parse_page


def extract_text(pages_df: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add a ``text`` column containing the main content of ``html``, with blocks joined by single spaces.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are removed.
    Character references are decoded. Null, empty and boilerplate-only pages produce an empty string, and malformed
    markup is parsed on a best-effort basis. Rows are processed independently, without a shuffle. ``sigma`` is the
    standard deviation of the smoothing kernel, in lines.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html.as_py(), sigma) for html in html_batch], pa.string()
        )

    return pages_df.withColumn("text", extract(sanitize_text("html")))


def extract_main_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text from a single HTML page."""
    lines, elements = parse_page(html)
    layout = Layout(lines, elements)
    if not layout.readable.any():
        return ""
    char_counts = (
        np.array([max(len(line.text) - line.link_chars, 1) for line in lines])
        * layout.readable
    )
    # Use a log scale so that one very long paragraph does not push all the others into the low cluster.
    ratios = np.log1p(char_counts / [line.tags for line in lines])
    smoothed = smooth(ratios, sigma)
    threshold = min(find_cluster_threshold(smoothed), smoothed[layout.readable].max())
    is_dense = smoothed >= threshold
    content_mask = layout.region(
        dense_chars=char_counts * is_dense, dense_alone=is_dense & (ratios >= threshold)
    )
    return " ".join(
        line.text
        for line, is_content in zip(lines, content_mask, strict=True)
        if is_content
    )


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    padded = values[np.arange(-radius, len(values) + radius).clip(0, len(values) - 1)]
    return np.convolve(padded, kernel / kernel.sum(), "valid")


def find_cluster_threshold(values: np.ndarray) -> float:
    """Return the minimum of the high cluster in the optimal two-means split with the low centroid fixed at zero.

    Without that constraint, a page with no boilerplate would have its content split into dense and sparse text.
    """
    descending = np.sort(values)[::-1]
    explained_sum_squares = descending.cumsum() ** 2 / np.arange(1, len(values) + 1)
    return descending[explained_sum_squares.argmax()]
