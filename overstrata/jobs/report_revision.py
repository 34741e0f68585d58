"""Apply a standard revision to existing overdraft reports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from overstrata.analyses import reports
from overstrata.analyses.features import add_features
from overstrata.analyses.kpis import Portfolio
from overstrata.cohorts import LETTER_CODES, CohortCodes
from overstrata.functions.text import parse_opt_in
from overstrata.operators.stratify import stratify
from overstrata.schema import PER_EXTRACT
from overstrata.session import temporary_stages
from overstrata.sinks.books import revise
from overstrata.sinks.store import ReportStore

REVISED_DATASETS = ("reg_e_distribution", "od_frequency_distribution")


def revise_overdraft_reports(
    store: ReportStore, accounts_df: DataFrame, codes: CohortCodes = LETTER_CODES
) -> None:
    """Normalize the opt-in flags in ``reg_e_distribution`` to Y/N and add the frequency bands.

    ``accounts_df`` holds the cleaned rows of the extracts whose reports should be revised. Covers
    and other datasets are not recomputed or rewritten.
    """
    normalized_flag = replace(
        reports.REG_E_FLAG,
        group=lambda flag: f"CASE {parse_opt_in(flag)} WHEN true THEN 'Y' WHEN false THEN 'N' END",
    )
    opt_in_report = replace(
        reports.reg_e_distribution(codes.personal), keys=[normalized_flag]
    )
    frequency_df = Portfolio.of(
        add_features(accounts_df), PER_EXTRACT
    ).frequency_distribution()
    with temporary_stages(store.spark):
        for name, df in zip(
            REVISED_DATASETS,
            [stratify(accounts_df, opt_in_report, PER_EXTRACT), frequency_df],
        ):
            revise(store, name, df)
