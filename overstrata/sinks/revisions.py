"""Merge-on-read revisions that replace one dataset of a bundle without rewriting the others.

    <root>/revisions-of-<bundle>/<number>-<attempt>/belongs_to=<owner>/part-...

Each revision is written to a new directory and becomes visible, atomically for all of its owners,
only once Spark writes the ``_SUCCESS`` marker. Nothing is deleted or moved, so an interrupted write
leaves every bundle unchanged. Readers take each owner's dataset from its latest revision. A revision
records the *base version* of the bundle it applies to in ``_edition``, and is ignored once a job
overwrites that owner's bundle.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from overstrata.functions.sql import array_literal, quoted
from overstrata.operators.aggregation import aggregate
from overstrata.sinks.folders import list_completed_folders, list_subfolder_entries
from overstrata.sinks.store import ReportStore

# Field of a dataset struct that lists the columns the row's owner does not have.
OMITTED_COLUMNS_FIELD = "_omitted"


def add_revision(store: ReportStore, bundle_name: str, revision_df: DataFrame) -> None:
    """Write a revision that supersedes the stored rows for the same owners and datasets."""
    owner, *sort_columns = revision_df.columns
    base_versions_df = _get_base_versions(
        store.read(bundle_name, file_column="_edition")
    )
    versioned_df = revision_df.join(base_versions_df, owner, "left").withColumnRenamed(
        "_current", "_edition"
    )
    revision_store = _get_revision_store(store, bundle_name)
    revision_no = max(_list_revisions(revision_store), default=0) + 1
    revision_store.write_summary(
        f"{revision_no}-{uuid.uuid4().hex}", versioned_df, owner, sort_columns
    )


def read_current_pages(
    store: ReportStore, bundle_name: str, owner: str | int | None
) -> DataFrame:
    """Read the bundle rows of all owners, or of one owner, with the latest revisions applied."""
    revision_store = _get_revision_store(store, bundle_name)
    revisions = {
        number: revision_store.read(name, owner)
        for number, name in _list_revisions(revision_store).items()
    }
    if not revisions:
        return store.read(bundle_name, owner)

    base_df = store.read(bundle_name, owner, file_column="_edition")
    dfs_by_revision = {0: base_df, **revisions}
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            _mark_omitted_columns(df, list(dfs_by_revision.values())).withColumn(
                "_number", lit(number)
            )
            for number, df in dfs_by_revision.items()
        ),
    )
    key_columns = base_df.columns[:2]
    valid_revisions_df = (
        combined_df.where("_number > 0")
        .select(*key_columns, "_edition", "_number")
        .distinct()
        .join(_get_base_versions(base_df), key_columns[0], "left")
        .where("_edition <=> _current")
    )
    return (
        combined_df.join(
            aggregate(valid_revisions_df, key_columns, {"_latest": "max(_number)"}),
            key_columns,
            "left",
        )
        .where("_number = coalesce(_latest, 0)")
        .drop("_edition", "_number", "_latest")
    )


def _get_revision_store(store: ReportStore, bundle_name: str) -> ReportStore:
    return store.below(f"revisions-of-{bundle_name}")


def _list_revisions(revision_store: ReportStore) -> dict[int, str]:
    """Return the directory names of committed, non-empty revisions, keyed by ascending number."""
    non_empty_folders = {
        folder
        for folder, _ in list_subfolder_entries(
            revision_store.spark, revision_store.root, "*=*"
        )
    }
    names = non_empty_folders.intersection(
        list_completed_folders(revision_store.spark, revision_store.root)
    )
    return dict(sorted((int(name.partition("-")[0]), name) for name in names))


def _get_base_versions(base_df: DataFrame) -> DataFrame:
    """Return each owner's base version: the name of its file, which is unique to each write."""
    return aggregate(base_df, base_df.columns[:1], {"_current": "max(_edition)"})


def _mark_omitted_columns(df: DataFrame, all_dfs: Sequence[DataFrame]) -> DataFrame:
    """Mark as omitted the columns that a dataset has in any of ``all_dfs`` but not in ``df``."""
    for name in df.columns[2:-1]:
        field_names = df.schema[name].dataType.names
        other_field_names = (
            other_df.schema[name].dataType.names
            for other_df in all_dfs
            if name in other_df.columns
        )
        if missing := sorted(
            set().union(*other_field_names) - {*field_names, OMITTED_COLUMNS_FIELD}
        ):
            omitted_expr = array_literal(missing) + (
                f" || {quoted(name)}.{OMITTED_COLUMNS_FIELD}"
                if OMITTED_COLUMNS_FIELD in field_names
                else ""
            )
            df = df.withColumn(
                name,
                col(quoted(name)).withField(OMITTED_COLUMNS_FIELD, expr(omitted_expr)),
            )
    return df
