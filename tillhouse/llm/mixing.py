"""Mix sources to target weights using weighted fair queueing.

Each source is a shuffled queue of documents, repeated up to ``max_epochs`` times. A document's virtual finish time
is its source's cumulative word count, including that document, divided by the source's target. Sorting by finish
time interleaves the sources so that every prefix of the mixture has the target proportions. The result is then
truncated at the budget.

Only built-in functions are used. Running sums are computed over sorted ranges, so neither a single source nor the
list of sources has to fit in one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    size,
    xxhash64,
)

from tillhouse.llm.documents import (
    document_key,
    pack_documents,
    unpack_documents,
    sanitize_text,
    tokenize_words,
)
from tillhouse.llm.groups import join_groups, with_running_sums
from tillhouse.operators.frames import null_safe_join
from tillhouse.sources.scratch import materialize

_DOCUMENT_SOURCE_KEYS = ["document", "source"]


class Mixture:
    """A weighted mixture of ``docs`` by their ``source`` column. ``weights`` has columns ``source`` and ``weight``.

    ``budget`` is in words and defaults to the corpus total. Documents are never split, so a source may miss its
    target by about one document, and the mixture never exceeds the budget. Output is deterministic per ``seed``.

    Null is treated as a regular source. Documents without words and sources without a positive weight are excluded,
    and multiple weights for a source are summed. Duplicate rows each count, and are selected or dropped together.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budget: int | None = None,
        max_epochs: int = 3,
        seed: int = 0,
    ):
        if max_epochs < 1:
            raise ValueError("max_epochs must be at least 1")
        self._docs = docs
        self._max_epochs = max_epochs
        word_count = size(tokenize_words(sanitize_text())).cast("long").alias("size")
        self._sizes = materialize(docs.select(document_key(), "source", word_count))
        agg_exprs = [F.sum("size").alias("source_size"), count("*").alias("n_rows")]
        sources = materialize(self._sizes.groupBy("source").agg(*agg_exprs))
        self.budget = _sum_column(sources, "source_size") if budget is None else budget
        self.targets = materialize(self._targets(sources, weights))
        self._schedule = materialize(self._fair_queue(seed))

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source`` for each input row."""
        epochs = self._schedule.groupBy(*_DOCUMENT_SOURCE_KEYS).agg(
            count("*").alias("epochs")
        )
        joined = null_safe_join(
            join_groups(self._sizes, self.targets, "source", "document"),
            epochs,
            _DOCUMENT_SOURCE_KEYS,
            "left",
        )
        words_taken = (col("size") * coalesce("epochs", lit(0))).alias("taken")
        return joined.select(
            "document.doc_id", "size", "source_size", "target", words_taken, "source"
        )

    def documents(self) -> DataFrame:
        """Return each row once per zero-based ``epoch`` it is selected in, with its word offset as ``position``."""
        scheduled = null_safe_join(
            pack_documents(self._docs).withColumn("source", col("row.source")),
            self._schedule,
            _DOCUMENT_SOURCE_KEYS,
        )
        return unpack_documents(scheduled, epoch=col("epoch"), position=col("position"))

    def _targets(self, sources: DataFrame, weights: DataFrame) -> DataFrame:
        """Allocate the budget by weight, redistributing any source's shortfall to the others (water-filling).

        All sources that are not exhausted end up at the same level of words per unit of weight. Sources are
        exhausted in order of supply per weight. Assuming the wrong number of exhausted sources underestimates the
        level, so the correct level is the maximum over all candidates.
        """
        positive_weights = (
            weights.filter("weight > 0")
            .groupBy("source")
            .agg(F.sum("weight").cast("double").alias("weight"))
        )
        weighted = null_safe_join(sources, positive_weights, ["source"], "left")
        weighted = weighted.withColumn("supply", col("source_size") * self._max_epochs)
        eligible = weighted.filter("weight IS NOT NULL")
        sort_order = [(col("supply") / col("weight")).desc(), "source"]
        cumulative = with_running_sums(
            eligible,
            [],
            sort_order,
            open_supply=col("supply"),
            open_weight=col("weight"),
        )
        remaining_budget = self.budget - (
            _sum_column(eligible, "supply") - col("open_supply")
        )
        words_per_weight = (
            cumulative.agg(F.max(remaining_budget / col("open_weight"))).first()[0]
            or 0.0
        )
        target = least(col("supply"), words_per_weight * coalesce("weight", lit(0.0)))
        return weighted.select(
            "source", "source_size", "n_rows", target.alias("target")
        )

    def _fair_queue(self, seed: int) -> DataFrame:
        entries = (
            self._sizes.filter("size > 0")
            .groupBy(*_DOCUMENT_SOURCE_KEYS)
            .agg(F.sum("size").alias("words"))
        )
        random_order = [xxhash64(lit(seed), "document"), "document"]
        queued = with_running_sums(entries, ["source"], random_order, sent=col("words"))
        candidates = join_groups(
            queued, self.targets.filter("target > 0"), "source", spread_by="document"
        )
        candidates = candidates.withColumn(
            "epoch", explode(sequence(lit(0), lit(self._max_epochs - 1)))
        )
        finish_time = (col("epoch") * col("source_size") + col("sent")) / col("target")
        with_finish_time = candidates.select(
            *_DOCUMENT_SOURCE_KEYS, "words", "epoch", finish_time.alias("finish")
        )
        interleaved = with_running_sums(
            with_finish_time,
            [],
            ["finish", *_DOCUMENT_SOURCE_KEYS, "epoch"],
            through=col("words"),
        )
        position = (col("through") - col("words")).alias("position")
        return interleaved.filter(col("through") <= self.budget).select(
            *_DOCUMENT_SOURCE_KEYS, "epoch", position
        )


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = materialize(docs.select("source").distinct())
    ranked = with_running_sums(sources, [], [asc_nulls_last("source")], rank=lit(1))
    return ranked.select(
        "source", lit(list(weights))[(col("rank") - 1) % len(weights)].alias("weight")
    )


def _sum_column(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0
