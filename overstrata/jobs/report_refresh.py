"""Publish reports and refresh them incrementally, one dataset at a time.

Each row has the ``as_of`` date of its source refresh, or null if it came from the initial extract.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from overstrata.operators.aggregation import aggregate
from overstrata.operators.declarations import Stratification
from overstrata.operators.lookup import join_lookup
from overstrata.operators.stratify import stratify, stratify_all
from overstrata.schema import PER_CLIENT
from overstrata.session import stage, temporary_stages
from overstrata.sinks.books import Book, revise
from overstrata.sinks.store import ReportStore


def publish_reports(
    store: ReportStore, accounts_df: DataFrame, reports: Mapping[str, Stratification]
) -> None:
    """Write a bundle of the given reports for each client from its initial extract."""
    with temporary_stages(store.spark):
        datasets = {
            name: df.selectExpr("*", "CAST(NULL AS DATE) AS as_of")
            for name, df in stratify_all(accounts_df, reports).items()
        }
        Book.of(datasets, "client_id").write(store, keep_others=True)


def refresh_dataset(
    store: ReportStore, name: str, report: Stratification, refreshes_df: DataFrame
) -> None:
    """Overwrite one dataset for each client with refreshes, using only its latest month.

    The store may hold any bundles keyed by client, such as data books. Other datasets and clients
    are unaffected. An interrupted write leaves the store unchanged and is safe to retry.
    """
    with temporary_stages(store.spark):
        report_df = stratify(latest_month(refreshes_df), report, [*PER_CLIENT, "as_of"])
        revise(store, name, report_df.selectExpr("* EXCEPT (as_of)", "as_of"))


def latest_month(refreshes_df: DataFrame) -> DataFrame:
    """Return the rows with each client's latest ``as_of``, deduplicated by ``refresh_id``."""
    max_as_of_df = stage(
        aggregate(refreshes_df, PER_CLIENT, {"as_of": "max(as_of)"}), "latest-months"
    )
    return join_lookup(
        refreshes_df, max_as_of_df, ["client_id", "as_of"]
    ).dropDuplicates(["refresh_id"])
