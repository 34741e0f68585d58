"""Validation and data profiling of delivered files, computed in a single pass before analysis."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from overstrata.analyses import quality
from overstrata.functions.sql import alias_exprs
from overstrata.operators.aggregation import aggregate
from overstrata.schema import ACCOUNT_COLUMNS, PER_FILE
from overstrata.session import stage
from overstrata.sources.cleaning import clean_accounts
from overstrata.sources.deliveries import IS_VALID_ROW, LINE_COUNTS, Delivery
from overstrata.sources.headers import header_mapping


@dataclass(frozen=True)
class LoadChecks:
    """A delivery and its ``counts``, grouped by file and by whether a line is an account row."""

    delivery: Delivery
    counts: DataFrame

    @classmethod
    def of(
        cls,
        delivery: Delivery,
        *,
        zero_fill: bool = False,
        date_formats: Sequence[str] = (),
    ) -> LoadChecks:
        """Eagerly count lines, cells and cleaned values in a single aggregation."""
        cell_kind_cols = alias_exprs(quality.cell_kind_exprs(ACCOUNT_COLUMNS))
        lines_df = delivery.lines.selectExpr(
            "file_id",
            "kind",
            f"{IS_VALID_ROW} AS is_row",
            *ACCOUNT_COLUMNS,
            *cell_kind_cols,
        )
        aggs = {
            **LINE_COUNTS,
            **quality.cell_count_aggs(ACCOUNT_COLUMNS),
            **quality.non_null_count_aggs(ACCOUNT_COLUMNS),
            **quality.key_metric_aggs(ACCOUNT_COLUMNS),
        }
        cleaned_df = clean_accounts(
            lines_df, zero_fill=zero_fill, date_formats=date_formats
        )
        counts_df = aggregate(cleaned_df, ["file_id", "is_row"], aggs)
        return cls(delivery, stage(counts_df, "load-checks"))

    def validation(self) -> DataFrame:
        """Return the result of ``Delivery.validation`` without rescanning the files."""
        aggs = {name: f"sum({name})" for name in LINE_COUNTS}
        return self.delivery.validation(aggregate(self.counts, PER_FILE, aggs))

    def sizes(self) -> DataFrame:
        """Return the ``source_file`` and ``row_count`` of each file that has account rows."""
        non_empty_files_df = self.counts.where("is_row").join(
            self.delivery.layouts, "file_id"
        )
        return non_empty_files_df.select("file_id", "source_file", "row_count")

    def profiles(self) -> dict[str, DataFrame]:
        """Return each file's inferred types, null counts and key metrics for its mapped columns."""
        counts_df = self.counts.where("is_row")
        layouts_df = self.delivery.layouts
        join_keys = ["file_id", "column_name"]
        mapped_columns_df = header_mapping(layouts_df).select(*join_keys, "position")
        types_df = quality.infer_column_types(
            counts_df, ACCOUNT_COLUMNS, PER_FILE
        ).drop("position")
        null_counts_df = quality.null_counts(counts_df, ACCOUNT_COLUMNS, PER_FILE)
        metrics = {name: name for name in quality.key_metric_aggs(ACCOUNT_COLUMNS)}
        metrics["total_spend"] = (
            "IF(array_contains(columns, 'spend'), total_spend, NULL)"
        )
        return {
            "column_types": mapped_columns_df.join(types_df, join_keys),
            "null_counts": null_counts_df.join(mapped_columns_df, join_keys, "semi"),
            "key_metrics": counts_df.join(layouts_df, "file_id").selectExpr(
                "file_id", *alias_exprs(metrics)
            ),
        }
