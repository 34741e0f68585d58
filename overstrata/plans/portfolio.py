"""Cross-client benchmarks, monthly trends and approximate aggregates for very large portfolios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from overstrata.analyses import benchmarks, estimates, refreshes
from overstrata.cohorts import ANY_CODES
from overstrata.sources.tables import read_accounts, read_table


def pooled_nsf_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratify pooled accounts by item count, using each client's codes and zero-fill setting."""
    bank_profiles_df = read_table(spark, data_dir, "bank_profiles")
    return benchmarks.pooled_nsf_stratification(
        read_accounts(spark, data_dir), bank_profiles_df
    )


def client_peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark and rank each client's overdraft rates against all other clients."""
    return benchmarks.peer_benchmark(read_accounts(spark, data_dir), ANY_CODES.open)


def item_concentration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's item distribution across deciles of accounts with overdraft items."""
    return benchmarks.item_deciles(read_accounts(spark, data_dir))


def monthly_overdraft_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate items, pay ratio and frequent users for open accounts per client and month."""
    return refreshes.monthly_trend(
        read_table(spark, data_dir, "account_refreshes"), ANY_CODES.open
    )


def nsf_bin_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each client's account transitions between NSF bins across consecutive refreshes."""
    return refreshes.bin_migration(read_table(spark, data_dir, "account_refreshes"))


def approx_deposit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper quantiles of deposits and balances, per client and overall.

    Only open accounts are included.
    """
    open_accounts_df = read_accounts(spark, data_dir).where(ANY_CODES.open.condition)
    return estimates.approx_quantiles(
        open_accounts_df, ["deposit_count", "deposit_amount", "avg_bal"]
    )


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accounts across the initial extract and refreshes, per client and band."""
    all_accounts_df = read_accounts(spark, data_dir).unionByName(
        read_table(spark, data_dir, "account_refreshes"), allowMissingColumns=True
    )
    return estimates.approx_distinct_accounts(all_accounts_df)
