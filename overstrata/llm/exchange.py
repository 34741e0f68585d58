"""Word classes by exchange clustering (Kneser and Ney, 1993) over a stored table of bigram counts.

The items being clustered are *units*, numbered by descending frequency. Unit 0 is the text boundary
and the only member of class 0. The table has one row per unit, with counts of its successors and
predecessors, so each task can independently find the class that maximises the corpus likelihood
for a unit. To avoid oscillation, only a third of the units may be reassigned per round
(Uszkoreit and Brants, 2008). Only reassignments and class bigram counts are collected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from overstrata.llm import arrays

# `others` packs neighbours as 16-bit integers: 2 * the neighbour's unit, plus 1 for a predecessor.
NEIGHBOUR_SCHEMA = "unit int, others binary, counts binary"
MAX_UNITS = 1 << 15
_STEPS_PER_ROUND = 3


def count_neighbours(sequence: np.ndarray) -> pa.RecordBatch:
    """Count each unit's neighbours in a sequence that starts and ends with a text boundary."""
    bigrams, counts = np.unique(sequence[:-1] << 16 | sequence[1:], return_counts=True)
    first, second = bigrams >> 16, bigrams & 0xFFFF
    units = np.concatenate([first, second]).astype(np.uint16)
    order = np.argsort(units, kind="stable")
    units, counts = units[order], np.tile(counts.astype(np.uint32), 2)[order]
    neighbour_ids = np.concatenate([2 * second, 2 * first + 1])[order]
    spans = (slice(*run) for run in pairwise(arrays.run_offsets(units).tolist()))
    return _pack_neighbours(
        (units[span.start], neighbour_ids[span], counts[span]) for span in spans
    )


def merge_neighbours(partial_counts: DataFrame) -> DataFrame:
    """Sum partial neighbour counts by unit. Rows are streamed, so tasks sum one unit at a time."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = []
        for unit, rows in groupby(_unpack_neighbours(batches), key=lambda row: row[0]):
            sums = np.zeros(2 * MAX_UNITS, np.uint64)
            for _, neighbour_ids, counts in rows:
                sums[neighbour_ids] += counts
            neighbour_ids = np.flatnonzero(sums > 0)
            merged.append((unit, neighbour_ids, sums[neighbour_ids]))
            if len(merged) == 64:
                yield _pack_neighbours(merged)
                merged.clear()
        yield _pack_neighbours(merged)

    by_unit = partial_counts.repartition("unit").sortWithinPartitions("unit")
    return by_unit.mapInArrow(merge, NEIGHBOUR_SCHEMA)


def cluster(
    neighbours: DataFrame, n_units: int, n_classes: int, rounds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class assignments and class bigram counts from the highest-likelihood round.

    The result is independent of partitioning because all updates in a round use the same state.
    """
    classes = np.append(0, 1 + np.arange(n_units - 1) % (n_classes - 1))
    states = [(classes, _count_class_bigrams(neighbours, classes, n_classes))]
    for round_no in range(rounds):
        active_units = neighbours.where(
            f"unit > 0 AND unit % {_STEPS_PER_ROUND} = {round_no % _STEPS_PER_ROUND}"
        )
        classes = _reassign_classes(active_units, *states[-1])
        states.append((classes, _count_class_bigrams(neighbours, classes, n_classes)))
    return max(states, key=lambda state: log_likelihood(state[1]))


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log likelihood."""
    return _n_log_n(class_bigrams).sum() - 2 * _n_log_n(class_bigrams.sum(axis=1)).sum()


def class_assignment_gains(
    class_bigrams: np.ndarray,
    current_class: int,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Return the log likelihood gain per class of adding a unit removed from ``current_class``.

    ``next_counts`` and ``prev_counts`` count the unit's successors and predecessors by class,
    excluding the unit itself. ``self_count`` is the number of times it follows itself.
    """
    remaining = class_bigrams.copy()
    class_totals = class_bigrams.sum(axis=1)
    unit_count = next_counts.sum() + self_count
    class_totals[current_class] -= unit_count
    remaining[current_class] -= next_counts
    remaining[:, current_class] -= prev_counts
    remaining[current_class, current_class] -= self_count

    def n_log_n_delta(counts: np.ndarray, added: np.ndarray | float) -> np.ndarray:
        return _n_log_n(counts + added) - _n_log_n(counts)

    bigram_gains = n_log_n_delta(remaining, next_counts) + n_log_n_delta(
        remaining.T, prev_counts
    )
    np.fill_diagonal(
        bigram_gains,
        n_log_n_delta(remaining.diagonal(), next_counts + prev_counts + self_count),
    )
    return bigram_gains.sum(axis=1) - 2 * n_log_n_delta(class_totals, unit_count)


def _reassign_classes(
    active_units: DataFrame, classes: np.ndarray, class_bigrams: np.ndarray
) -> np.ndarray:
    def find_best_classes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        units, best_classes = [], []
        for unit, *context in _iter_context_counts(
            batches, classes, len(class_bigrams)
        ):
            units.append(unit)
            best_classes.append(
                1
                + class_assignment_gains(class_bigrams, classes[unit], *context)[
                    1:
                ].argmax()
            )
        yield pa.record_batch(
            {"unit": np.array(units, int), "chosen": np.array(best_classes, int)}
        )

    assignments = active_units.mapInArrow(
        find_best_classes, "unit long, chosen long"
    ).toArrow()
    new_classes = classes.copy()
    new_classes[assignments["unit"].to_numpy()] = assignments["chosen"].to_numpy()
    return new_classes


def _count_class_bigrams(
    neighbours: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class_bigrams = np.zeros((n_classes, n_classes))
        for unit, next_counts, _, self_count in _iter_context_counts(
            batches, classes, n_classes
        ):
            class_bigrams[classes[unit]] += next_counts
            class_bigrams[classes[unit], classes[unit]] += self_count
        yield pa.record_batch(
            {"cell": np.arange(class_bigrams.size), "n": class_bigrams.ravel()}
        )

    partial_counts = neighbours.mapInArrow(count_partition, "cell long, n double")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    class_bigrams = np.zeros((n_classes, n_classes))
    class_bigrams.ravel()[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return class_bigrams


def _iter_context_counts(
    batches: Iterator[pa.RecordBatch], classes: np.ndarray, n_classes: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, float]]:
    """Yield each unit, its successor and predecessor counts by class, and its self-bigram count."""
    bins = np.column_stack([classes, classes + n_classes]).ravel()
    for unit, neighbour_ids, counts in _unpack_neighbours(batches):
        context_counts = np.bincount(
            bins[neighbour_ids], counts, 2 * n_classes
        ).reshape(2, -1)
        self_count = float(counts[neighbour_ids == 2 * unit].sum())
        context_counts[:, classes[unit]] -= self_count
        yield unit, context_counts[0], context_counts[1], self_count


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _pack_neighbours(
    rows: Iterable[tuple[int, np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    """Serialise rows, storing each row's counts in the narrowest type that fits (usually uint8)."""
    columns = {"unit": [], "others": [], "counts": []}
    for unit, neighbour_ids, counts in rows:
        columns["unit"].append(int(unit))
        columns["others"].append(neighbour_ids.astype("<u2").tobytes())
        width = np.min_scalar_type(counts.max()).itemsize
        columns["counts"].append(counts.astype(f"<u{width}").tobytes())
    types = {"unit": pa.int32(), "others": pa.binary(), "counts": pa.binary()}
    return pa.record_batch(columns, schema=pa.schema(types))


def _unpack_neighbours(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for chunk in arrays.chunk_slices(batch["others"]):
            for unit, neighbour_ids, counts in zip(*batch[chunk].to_pydict().values()):
                neighbour_ids = np.frombuffer(neighbour_ids, "<u2")
                yield unit, neighbour_ids, np.frombuffer(
                    counts, f"<u{len(counts) // len(neighbour_ids)}"
                )
