"""Mix sources to target weights by Pareto order sampling, using only built-in Spark functions.

A source whose target is 1.4 times its size contributes one guaranteed copy of every document, plus
a fixed-size sample for the remaining 0.4. Each document has an inclusion probability ``p`` and a
uniform random number ``u``, and the sample consists of the documents with the smallest
``(u / (1 - u)) / (p / (1 - p))`` (Rosén, "On sampling with probability proportional to size",
1997).

Sources are never sorted. Each source's cutoff rank is found by successively finer histograms, which
are partially aggregated within each task, and each document's rank is then compared with the
cutoff. No single task processes all sources, so this scales to one source per website.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    expr,
    lit,
    shiftright,
    struct,
)

from overstrata.functions.sql import array_literal, literal
from overstrata.llm.columns import column
from overstrata.llm.sampling import hash_uniform
from overstrata.llm.words import word_count
from overstrata.operators.aggregation import aggregate
from overstrata.operators.lookup import join_lookup
from overstrata.operators.ranking import with_distributed_row_number
from overstrata.session import stage

_OUTPUT_COLUMNS = ("size", "source_size", "target", "inclusion", "copies", "taken")
_RANK_BITS = 60
# Low-order rank bits left unresolved by each pass. The last pass covers a millionth of a source.
_UNRESOLVED_BITS_PER_PASS = (50, 40, 0)


@dataclass(frozen=True)
class CorpusMix:
    """Specifies how much each source contributes to a mixed corpus. Sizes are measured in words.

    ``weights`` is either a mapping from source to weight, where unlisted sources get zero, or a
    sequence that is cycled over the sources in code point order, nulls last. The total budget,
    ``budget`` times the corpus size, is divided among the sources by weight. Each source is capped
    at ``max_copies`` times its own size, and the excess is redistributed among the others.

    Inclusion probabilities increase with length, most steeply below ``full_length`` words, so short
    fragments are dropped first. With ``full_length=0`` they are uniform within a source. ``fixed``
    sets the unit of the fixed sample size: with ``"words"``, a source misses its target by at most
    half a document; with ``"documents"``, it meets the target in expectation.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 2
    full_length: int = 200
    fixed: Literal["words", "documents"] = "words"
    seed: int = 0
    id_col: str = "doc_id"
    source_col: str = "source"
    text_col: str = "text"

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.budget, self.max_copies, self.full_length) < 0
        ):
            raise ValueError(
                "a mix needs weights, and none of its numbers may be negative"
            )
        if self.fixed not in ("words", "documents"):
            raise ValueError(
                f"a sample is fixed in words or documents, not {self.fixed!r}"
            )

    def allocate(self, docs: DataFrame) -> DataFrame:
        """Compute how many copies of each row the mix includes. The texts are scanned once.

        Returns the id and source columns, ``size``, ``source_size``, the source's ``target``, the
        ``inclusion`` probability of one extra copy beyond the guaranteed ones, the total ``copies``,
        and the number of words ``taken``. Other columns of ``docs`` are not read.

        A null source is treated like any other source. A null or empty text has size 0 and gets
        only the guaranteed copies. Duplicate rows each count. Rows with the same id (including
        null), source and size have the same rank, so either all or none of them are sampled. The
        result does not depend on partitioning.
        """
        doc_sizes = stage(self._sized(docs), "document-sizes")
        allocated = self._with_copies(doc_sizes, self._plan(doc_sizes))
        keys = [col("id").alias(self.id_col), col("source.name").alias(self.source_col)]
        return allocated.select(*keys, *_OUTPUT_COLUMNS)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, repeating each full row as many times as ``allocate`` assigns.

        The texts are scanned a second time to avoid shuffling them.
        """
        plan = self._plan(stage(self._sized(docs), "document-sizes"))
        allocated = self._with_copies(self._sized(docs, struct("*").alias("row")), plan)
        repeated = allocated.select("row", explode(array_repeat(lit(0), "copies")))
        return repeated.select("row.*")

    def _sized(self, docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
        doc_sizes = docs.select(
            column(self.id_col).alias("id"),
            # Wrap the source in a struct to make the join key null-safe.
            struct(column(self.source_col).cast("string").alias("name")).alias(
                "source"
            ),
            word_count(column(self.text_col).cast("string")).alias("size"),
            *passthrough_cols,
        )
        preference = f"size / greatest(size + {self.full_length}, 1)"
        return doc_sizes.withColumn("preference", expr(preference))

    def _plan(self, doc_sizes: DataFrame) -> DataFrame:
        """Compute each source's target and cutoff ``last_rank``, which is null for an empty sample."""
        targets = self._targets(doc_sizes)
        amount = "size" if self.fixed == "words" else "1"
        # The cutoff is among the ranks starting with `prefix`; `filled` totals all lower ranks.
        search_state = targets.selectExpr(
            "*", "0L AS prefix", "0L AS filled", "double(NULL) AS quota"
        )
        for prev_shift, shift in zip(
            (_RANK_BITS, *_UNRESOLVED_BITS_PER_PASS), _UNRESOLVED_BITS_PER_PASS
        ):
            histogram = (
                self._ranked(doc_sizes, search_state)
                .where(f"shiftright(rank, {prev_shift}) = prefix")
                .withColumn("prefix", shiftright("rank", shift))
                .groupBy(*search_state.columns)
                .agg(
                    expr(f"sum({amount}) AS amount"),
                    expr(
                        f"sum(CAST(inclusion * {amount} AS decimal(28, 12))) AS expected"
                    ),
                )
            )
            cutoff_bins = stage(_find_cutoff_bins(histogram), "mix-boundary")
            search_state = cutoff_bins.drop("amount")
        # Include the document at the cutoff if that brings the sample closer to its target size.
        last_rank = "prefix - int(quota - filled < amount / 2) AS last_rank"
        plan = targets.join(
            cutoff_bins.selectExpr("source", last_rank), "source", "left"
        )
        return stage(plan, "mix-plan")

    def _targets(self, doc_sizes: DataFrame) -> DataFrame:
        """Compute source targets by water-filling: equal words per unit weight, up to each cap."""
        # Decimal sums are order-independent, so reruns produce bit-identical ranks.
        preference_sum = "double(sum(CAST(preference * size AS decimal(28, 12))))"
        sources = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"),
            expr(f"{preference_sum} / greatest(sum(size), 1) AS mean_preference"),
        )
        cap = f"if(weight > 0, {self.max_copies} * source_size, 0) AS most"
        sources = stage(self._weighted(sources).selectExpr("*", cap), "mix-sources")
        target = (
            f"least(double(most), weight * {literal(self._level(sources))}) AS target"
        )
        return sources.selectExpr("source", "source_size", "mean_preference", target)

    def _weighted(self, sources: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            branches = [
                f"WHEN source.name <=> {literal(name)} THEN {literal(float(weight))}"
                for name, weight in self.weights.items()
            ]
            return sources.selectExpr(
                "*", f"CASE {' '.join(branches)} ELSE 0D END AS weight"
            )
        named_sources = sources.selectExpr("*", "source.name", "0 AS corpus")
        weight = f"{array_literal(map(float, self.weights))}[(row_no - 1) % {len(self.weights)}]"
        numbered_sources = with_distributed_row_number(
            named_sources, ["corpus"], ["name"], {}
        )
        return numbered_sources.selectExpr(*sources.columns, f"{weight} AS weight")

    def _level(self, sources: DataFrame) -> float:
        """Find the water-filling level, in words per unit weight.

        The budget left by capped sources is redistributed until no more sources reach their cap.
        Each iteration collects one aggregate row per distinct weight.
        """
        level = 0.0
        while True:
            is_capped = f"most <= weight * {literal(level)}"
            measures = {
                "words": "sum(source_size)",
                "given": f"sum(if({is_capped}, most, 0))",
                "n_open": f"count_if(NOT {is_capped})",
            }
            totals = aggregate(sources, ["weight"], measures).collect()
            remaining_words = self.budget * sum(row.words for row in totals) - sum(
                row.given for row in totals
            )
            remaining_weight = math.fsum(row.weight * row.n_open for row in totals)
            if not remaining_weight or remaining_words / remaining_weight <= level:
                return level
            level = remaining_words / remaining_weight

    def _ranked(self, doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
        """Add guaranteed copies (``certain``), ``inclusion`` probability and Pareto ``rank``."""
        # Stays between 0 and 1, and its word-weighted mean within a source equals `share`.
        inclusion = "share + least(share, 1 - share) * (preference - mean_preference)"
        # The odds ratio is mapped monotonically to an integer rank below.
        odds_ratio = "try_divide(draw / (1 - draw), inclusion / (1 - inclusion))"
        max_rank = (1 << _RANK_BITS) - 1
        return (
            join_lookup(doc_sizes, sources, ["source"])
            .withColumn("draw", hash_uniform(lit(self.seed), "id"))
            .selectExpr("*", "target / greatest(source_size, 1) AS rate")
            .selectExpr("*", "int(rate) AS certain", "rate % 1 AS share")
            .selectExpr(
                "*", f"if(size > 0, least({inclusion}, 1 - 1e-15), 0) AS inclusion"
            )
            .selectExpr("*", f"{odds_ratio} AS quotient")
            .selectExpr(
                "*", f"bigint(quotient / (1 + quotient) * {max_rank - 1024}) AS rank"
            )
        )

    def _with_copies(self, doc_sizes: DataFrame, plan: DataFrame) -> DataFrame:
        return (
            self._ranked(doc_sizes, plan)
            .selectExpr("*", "certain + if(rank <= last_rank, 1, 0) AS copies")
            .selectExpr("*", "copies * size AS taken")
        )


def _find_cutoff_bins(histogram: DataFrame) -> DataFrame:
    """Find the bin where each source's running total reaches its quota, set on the first pass."""
    preceding_total = "sum(amount) OVER (PARTITION BY source ORDER BY prefix) - amount"
    quota = "coalesce(quota, double(sum(expected) OVER (PARTITION BY source)))"
    return (
        histogram.withColumns(
            {"filled": expr(f"filled + {preceding_total}"), "quota": expr(quota)}
        )
        .where("filled < quota AND quota <= filled + amount")
        .drop("expected")
    )
