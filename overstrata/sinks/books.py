"""Dataset bundles: all the small datasets of one report, stored in a single Parquet file.

A report has about a dozen datasets of a dozen rows each. Writing one file per dataset for thousands
of extracts would create a small-files problem and slow down every later listing. In a bundle, each
row is tagged with its dataset name and stores its values in the struct column of that name, so each
dataset keeps its own schema and column order, and all datasets are committed together. Use
``revise`` to replace a single dataset.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from overstrata.functions.sql import (
    array_literal,
    column_list,
    literal,
    alias_exprs,
    quoted,
)
from overstrata.schema import ColumnError, require_columns
from overstrata.session import run_concurrently
from overstrata.sinks.revisions import (
    OMITTED_COLUMNS_FIELD,
    add_revision,
    read_current_pages,
)
from overstrata.sinks.store import ReportStore

DEFAULT_BUNDLE_NAME = "book"


def _as_number(column: StructField, value: str) -> str:
    return f"double({value})"


@dataclass(frozen=True)
class Book:
    """Named datasets in one DataFrame: the owner column, ``dataset``, then a struct per dataset."""

    pages: DataFrame

    @classmethod
    def of(cls, datasets: Mapping[str, DataFrame], owner: str) -> Book:
        """Build a bundle from datasets that all contain the owner column.

        A dataset may use an ``OMITTED_COLUMNS_FIELD`` column to list the columns an owner lacks.
        """
        tagged_dfs = []
        for name, df in datasets.items():
            struct_expr = f"struct({column_list(c for c in df.columns if c != owner)})"
            dataset_exprs = alias_exprs(
                dict.fromkeys(datasets, "NULL") | {name: struct_expr}
            )
            tagged_dfs.append(
                df.selectExpr(
                    quoted(owner), f"{literal(name)} AS dataset", *dataset_exprs
                )
            )
        return cls(reduce(lambda acc, df: acc.union(df), tagged_dfs))

    @classmethod
    def read(
        cls,
        store: ReportStore,
        owner: str | int | None = None,
        *,
        kind: str = DEFAULT_BUNDLE_NAME,
    ) -> Book:
        """Read the bundles of all owners, or of one owner, with the latest revisions applied."""
        return cls(read_current_pages(store, kind, owner))

    def write(
        self,
        store: ReportStore,
        kind: str = DEFAULT_BUNDLE_NAME,
        *,
        keep_others: bool = False,
    ) -> None:
        """Write one file per owner. Overwrite all bundles, or only these with ``keep_others``."""
        sort_columns = ["dataset", *self.names]
        store.write_summary(
            kind, self.pages, self.owner, sort_columns, keep_others=keep_others
        )

    def replace(self, store: ReportStore, owners_df: DataFrame) -> None:
        """Overwrite the bundles of the given owners, truncating those that now have no rows."""
        with store.replacing(DEFAULT_BUNDLE_NAME, owners_df):
            self.write(store, keep_others=True)

    @property
    def owner(self) -> str:
        """The name of the owner column, which the bundle is partitioned by."""
        return self.pages.columns[0]

    @property
    def names(self) -> list[str]:
        """The dataset names, in the order they were added."""
        return self.pages.columns[2:]

    def columns(self, name: str) -> StructType:
        """Return a dataset's schema, excluding the owner column."""
        return StructType(
            [field for field in self._page(name) if field.name != OMITTED_COLUMNS_FIELD]
        )

    def label_column(self, name: str) -> str | None:
        """Return the dataset's first string column, which labels its rows, or None."""
        string_columns = (
            column.name
            for column in self.columns(name)
            if column.dataType == StringType()
        )
        return next(string_columns, None)

    def dataset(self, name: str) -> DataFrame:
        """Return one dataset, dropping the columns that are omitted for every owner."""
        omitted_sets = [set(columns) for columns in self._omissions(name)]
        return self._without(name, set.intersection(*omitted_sets))

    def variants(self, name: str) -> list[DataFrame]:
        """Split a dataset for export into one DataFrame per distinct schema among its owners."""
        omitted_lists = self._omissions(name)
        if len(omitted_lists) == 1:
            return [self._without(name, omitted_lists[0])]
        return [
            self._without(
                name,
                omitted_columns,
                f"{self._omitted(name)} = {array_literal(omitted_columns)}",
            )
            for omitted_columns in omitted_lists
        ]

    def datasets(self) -> dict[str, DataFrame]:
        """Return all datasets, keyed by name."""
        return {name: self.dataset(name) for name in self.names}

    def field(self, column: str) -> str:
        """Build SQL over ``pages`` that selects a column of each row's dataset, or null if absent."""
        matching_datasets = [
            name for name in self.names if column in self.columns(name).names
        ]
        return f"coalesce({''.join(f'{quoted(name)}.{quoted(column)}, ' for name in matching_datasets)}NULL)"

    def cells(
        self,
        names: Sequence[str] | None = None,
        render: Callable[[StructField, str], str] = _as_number,
    ) -> DataFrame:
        """Unpivot the datasets to long format, with one row per dataset row and numeric column.

        Returns the owner, ``dataset``, ``row_no``, ``label``, ``column_no``, ``measure`` and
        ``value``. A dataset without a string column is labelled ``All``. ``render`` takes a column's
        field and its SQL reference, and returns the SQL expression for ``value``.
        """
        when_clauses = [
            f"WHEN {literal(n)} THEN {self._figures(n, render)}"
            for n in names or self.names
        ]
        unpivoted_df = self.pages.selectExpr(
            quoted(self.owner),
            "dataset",
            f"int({self.field('row_no')}) AS row_no",
            f"inline(CASE dataset {' '.join(when_clauses)} END)",
        )
        return unpivoted_df.where("measure IS NOT NULL")

    def export(self, store: ReportStore) -> None:
        """Write each dataset to its own directory, leaving out each owner's omitted columns."""

        def export_dataset(name: str) -> None:
            for df in self.variants(name):
                store.write_summary(name, df, self.owner, keep_others=True)

        run_concurrently(
            store.spark, [partial(export_dataset, name) for name in self.names]
        )

    def _page(self, name: str) -> StructType:
        return self.pages.schema[name].dataType

    def _omitted(self, name: str) -> str:
        return f"coalesce({quoted(name)}.{OMITTED_COLUMNS_FIELD}, array())"

    def _omissions(self, name: str) -> list[list[str]]:
        """Collect the distinct lists of omitted columns. As subsets of one schema, they are few."""
        if OMITTED_COLUMNS_FIELD not in self._page(name).names:
            return [[]]
        dataset_df = self.pages.where(f"dataset = {literal(name)}")
        return dataset_df.selectExpr(f"collect_set({self._omitted(name)})").first()[
            0
        ] or [[]]

    def _without(
        self, name: str, omitted_columns: Collection[str], condition: str = "true"
    ) -> DataFrame:
        dataset_df = self.pages.where(f"dataset = {literal(name)} AND {condition}")
        return dataset_df.selectExpr(quoted(self.owner), f"{quoted(name)}.*").drop(
            OMITTED_COLUMNS_FIELD, *omitted_columns
        )

    def _figures(self, name: str, render: Callable[[StructField, str], str]) -> str:
        """Build SQL for an array of a row's numeric cells. Omitted columns get a null measure."""
        label_column = self.label_column(name)
        label_expr = (
            f"{quoted(name)}.{quoted(label_column)}" if label_column else "'All'"
        )
        display_columns = [
            column for column in self.columns(name) if column.name != "row_no"
        ]
        cell_exprs = []
        for column_no, column in enumerate(display_columns, 1):
            if isinstance(column.dataType, NumericType):
                cell_fields = {
                    "label": label_expr,
                    "column_no": literal(column_no),
                    "measure": literal(column.name),
                    "value": render(column, f"{quoted(name)}.{quoted(column.name)}"),
                }
                if OMITTED_COLUMNS_FIELD in self._page(name).names:
                    is_omitted = f"array_contains({self._omitted(name)}, {cell_fields['measure']})"
                    cell_fields["measure"] = (
                        f"IF({is_omitted}, NULL, {cell_fields['measure']})"
                    )
                cell_exprs.append(f"struct({', '.join(alias_exprs(cell_fields))})")
        return f"array({', '.join(cell_exprs)})"


def revise(store: ReportStore, name: str, df: DataFrame) -> None:
    """Add or replace one dataset in the stored bundles of the owners present in ``df``.

    Other datasets and owners are not rewritten. The revision is atomic across these owners: if it
    is interrupted, none of them change. Columns may be added or dropped, but cannot change type.
    """
    bundle = Book.read(store)
    require_columns(df, [bundle.owner])
    stored_columns = bundle.columns(name) if name in bundle.names else []
    stored_types = {
        column.name: column.dataType.simpleString() for column in stored_columns
    }
    if type_mismatches := [
        column
        for column, dtype in df.dtypes
        if stored_types.get(column, dtype) != dtype
    ]:
        raise ColumnError(
            f"{name} is stored with other types for: {', '.join(type_mismatches)}"
        )
    add_revision(store, DEFAULT_BUNDLE_NAME, Book.of({name: df}, bundle.owner).pages)
