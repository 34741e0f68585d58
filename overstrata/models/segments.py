"""Behavioural segmentation, used for segment KPIs when a bank supplies no segments."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from overstrata.functions.bands import DEPOSIT_BANDS
from overstrata.functions.sql import literal, alias_exprs
from overstrata.operators.aggregation import aggregate
from overstrata.operators.kmeans import Centres, refine_clusters, assign_nearest_centre
from overstrata.sinks.store import ReportStore

SEGMENTS_DATASET = "segments"
INPUT_COLUMNS = ("avg_bal", "deposit_count", "deposit_amount", "swipes", "total_items")

_LOG_FEATURES = {
    f"{column}_log": f"log1p(greatest({column}, 0))" for column in INPUT_COLUMNS
}


@dataclass(frozen=True)
class Segmentation:
    """A k-means model of six segments, numbered from 1 in descending order of size.

    The features are ln(1 + x) of the five inputs, with missing or negative values treated as 0,
    standardised using the mean and standard deviation of the training data.

    Attributes:
        scores: The z-score SQL expression for each log-transformed feature.
        centres: The centre of each segment. Rows are assigned to the nearest centre.
    """

    scores: Mapping[str, str]
    centres: Centres

    @classmethod
    def fit(cls, accounts: DataFrame) -> Segmentation:
        """Fit k-means, initialised from the six deposit frequency bands."""
        band_expr = DEPOSIT_BANDS.number("greatest(deposit_count, 0)")
        log_df = accounts.selectExpr(
            *alias_exprs(_LOG_FEATURES), f"{band_expr} AS band"
        )
        z_scores = _z_score_exprs(log_df)
        features_df = log_df.selectExpr(*alias_exprs(z_scores), "band")
        clusters = refine_clusters(
            features_df, list(z_scores), "band", k=len(DEPOSIT_BANDS.labels)
        )
        by_size = sorted(
            clusters.sizes, key=lambda cluster: (-clusters.sizes[cluster], cluster)
        )
        centres = {
            by_size.index(cluster) + 1: centre
            for cluster, centre in clusters.centres.items()
            if cluster in by_size
        }
        return cls(z_scores, centres)

    def assign(self, accounts: DataFrame) -> DataFrame:
        """Add ``segment_no`` to every row, without a shuffle."""
        return self._scored(accounts).drop(*_LOG_FEATURES, *self.scores)

    def profile(self, accounts: DataFrame) -> DataFrame:
        """Return each segment's row count and the means of its features and raw inputs."""
        means = {
            f"mean_{name}": f"avg({name})" for name in [*self.scores, *INPUT_COLUMNS]
        }
        return aggregate(
            self._scored(accounts), ["segment_no"], {"row_count": "count(*)", **means}
        )

    def _scored(self, accounts: DataFrame) -> DataFrame:
        features_df = accounts.selectExpr("*", *alias_exprs(_LOG_FEATURES)).selectExpr(
            "*", *alias_exprs(self.scores)
        )
        return assign_nearest_centre(
            features_df, list(self.scores), self.centres, "segment_no"
        )


def segment_accounts(accounts: DataFrame, output: str) -> DataFrame:
    """Fit a segmentation, write its profile as ``segments``, and add ``segment_no`` to the rows."""
    segmentation = Segmentation.fit(accounts)
    ReportStore(accounts.sparkSession, output).write(
        SEGMENTS_DATASET, segmentation.profile(accounts)
    )
    return segmentation.assign(accounts)


def _z_score_exprs(log_df: DataFrame) -> dict[str, str]:
    """Build the z-score SQL expression for each log feature. Constant features map to 0."""
    moments_template = "IF(min({0}) < max({0}), array(avg({0}), stddev_pop({0})), NULL)"
    moments = log_df.selectExpr(*map(moments_template.format, _LOG_FEATURES)).first()
    z_scores = {}
    for column, log_col, mean_std in zip(INPUT_COLUMNS, _LOG_FEATURES, moments):
        z_score = (
            "({} - {}) / {}".format(log_col, *map(literal, mean_std))
            if mean_std
            else "0D"
        )
        z_scores[f"{column}_score"] = z_score
    return z_scores
