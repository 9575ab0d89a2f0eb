"""Build a training mix from raw documents using five ``tillhouse.llm`` stages.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except the last
preserve the input columns. Edge cases are handled by the underlying operator, and empty input yields empty output.

Run it as ``spark-submit corpus_pipeline.py CORPUS OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.documents import pack_passthrough_columns, unpack_documents
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.mixing import Mixture, assign_round_robin_weights
from tillhouse.llm.quality import filter_by_quality
from tillhouse.llm.queries import read_table
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.session import build_session
from tillhouse.sources.scratch import materialize, create_scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty text) or come from a rejected source."""
    return filter_by_quality(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents. Keep all rows and update ``n_chars`` where text changed."""
    column_updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        column_updates["n_chars"] = when(col("n_dropped") > 0, text_length).otherwise(
            col("row.n_chars")
        )
    return unpack_documents(
        dedup_lines(pack_passthrough_columns(docs)), **column_updates
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group. Texts without words form one group."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the corpus's benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of a document, with its ``epoch`` and ``position`` in the training order."""
    return Mixture(docs, assign_round_robin_weights(docs)).documents()


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_common_lines),
    ("simhash_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark)
    for _, stage in STAGES:
        previous_scratch_dir = scratch_dir
        scratch_dir = create_scratch_folder(spark)
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir.new_path())
        previous_scratch_dir.discard()
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output",
        help="new folder for the mix, whose files and rows are in the order of training",
    )
    args = parser.parse_args()
    run(build_session(), args.corpus).orderBy("position").write.parquet(args.output)


if __name__ == "__main__":
    main()
