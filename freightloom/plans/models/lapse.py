"""Predict customer churn: the probability of no shipments in the coming month."""

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    inline,
    least,
    lit,
    log1p,
    struct,
    when,
)

from freightloom.operators.views import latest_ship_date
from freightloom.plans.customers.activity import ACTIVE_DAYS
from freightloom.sources.scratch import materialize
from freightloom.sources.tables import read_tables

# A customer has churned if they have no shipments from the cutoff through ACTIVE_DAYS later.
OUTCOME_DAYS = ACTIVE_DAYS + 1
# Minimum days of history required before a cutoff for it to be used in training.
MIN_HISTORY_DAYS = 60
# Lookback windows, in days before the cutoff, for the shipment count features.
LOOKBACK_DAYS = (30, 90, 365)
# Inverse of the prior variance of a standardised coefficient.
PRIOR_PRECISION = 1.0

# Shipment counts are capped at this value when fitting the rate model's prior.
FITTED_COUNTS = 6
# Mean days until permanent dropout, as assumed by the rate model.
MEAN_LIFETIME_DAYS = 1000


def predict_churn(
    customers: DataFrame,
    shipments: DataFrame,
    cutoff: Column,
    num_training_cutoffs: int = 3,
) -> DataFrame:
    """Return predicted and observed churn for each customer who shipped before the cutoff.

    Trains a logistic regression on all customers at ``num_training_cutoffs`` earlier cutoffs, one
    month apart, whose labels were known by ``cutoff``. If the training data lacks either class,
    falls back to a rate model based only on each customer's shipping rate and recency.

    No data on or after the cutoff leaks into ``lapse_probability``. A cutoff after the last
    shipment gives a true forecast, in which case ``lapsed`` is not yet meaningful.
    """
    snapshots = materialize(
        _build_customer_snapshots(customers, shipments, cutoff, num_training_cutoffs),
        "snapshots",
    )
    history_days = snapshots.agg(F.max("tenure")).first()[0] or 0
    features_df = snapshots.withColumn("features", _build_feature_vector())
    num_usable_cutoffs = (history_days - MIN_HISTORY_DAYS) // OUTCOME_DAYS
    training_df = features_df.where(col("rehearsal").between(1, num_usable_cutoffs))
    churned_count, training_count = training_df.agg(
        count_if("lapsed"), F.count(lit(1))
    ).first()

    scoring_df = features_df.where(col("rehearsal") == 0)
    if 0 < churned_count < training_count:
        estimator = LogisticRegression(regParam=PRIOR_PRECISION / training_count)
        model = estimator.fit(
            training_df.withColumn("label", col("lapsed").cast("int"))
        )
        scoring_df = model.transform(scoring_df)
        probability = vector_to_array("probability")[1]
    else:
        probability = _churn_probability_from_rate(
            *_fit_rate_prior(scoring_df), history_days
        )
    return scoring_df.select(
        "customer_id", "lapsed", probability.alias("lapse_probability")
    )


def _fit_rate_prior(snapshot_df: DataFrame) -> tuple[float, float]:
    """Fit a gamma prior on shipments per customer over the history and return its shape and rate.

    Under this prior, counts are negative binomial. A grid search maximises the zero-truncated
    likelihood, since customers without shipments are not observed.
    """
    histogram = dict(
        snapshot_df.groupBy(least("shipped", lit(FITTED_COUNTS))).count().collect()
    )
    shape, rate = (
        axis.ravel() for axis in np.meshgrid(*[np.geomspace(0.01, 30, 120)] * 2)
    )
    pmf = [(rate / (rate + 1)) ** shape]
    for count in range(1, FITTED_COUNTS):
        pmf.append(pmf[-1] * (shape + count - 1) / count / (rate + 1))
    pmf.append(np.maximum(1 - sum(pmf), 1e-12))
    weights = [histogram.get(count, 0) for count in range(1, FITTED_COUNTS + 1)]
    best_index = np.argmax(weights @ np.log(pmf[1:] / (1 - pmf[0])))
    return float(shape[best_index]), float(rate[best_index])


def _churn_probability_from_rate(
    shape: float, rate: float, history_days: int
) -> Column:
    """Return the probability that a customer has dropped out, or is active but will not ship."""
    posterior_shape = col("shipped") + shape
    exposure_days = (1 + rate) * history_days
    dropout_term = (
        F.pow(exposure_days / (exposure_days - col("silence")), posterior_shape - 1) - 1
    )
    dropout_odds = (
        dropout_term * exposure_days / (posterior_shape - 1) / MEAN_LIFETIME_DAYS
    )
    return 1 - (
        1 - F.pow(exposure_days / (exposure_days + OUTCOME_DAYS), posterior_shape)
    ) / (1 + dropout_odds)


def _build_customer_snapshots(
    customers: DataFrame,
    shipments: DataFrame,
    cutoff: Column,
    num_training_cutoffs: int,
) -> DataFrame:
    """Build point-in-time features and labels per customer and cutoff in a single aggregation."""
    day = col("day")

    def build_snapshot(cutoff_index: int) -> Column:
        cutoff_day = -cutoff_index * OUTCOME_DAYS
        past_day = when(day < cutoff_day, day)
        return struct(
            lit(cutoff_index).alias("rehearsal"),
            (cutoff_day - F.max(past_day)).alias("silence"),
            (cutoff_day - F.min(past_day)).alias("tenure"),
            F.count(past_day).alias("shipped"),
            *(
                count_if(past_day >= cutoff_day - days).alias(f"last_{days}")
                for days in LOOKBACK_DAYS
            ),
            (count_if(day.between(cutoff_day, cutoff_day + ACTIVE_DAYS)) == 0).alias(
                "lapsed"
            ),
        )

    return (
        shipments.withColumn("day", datediff("shipment_date", cutoff))
        .groupBy("customer_id")
        .agg(
            array(*map(build_snapshot, range(num_training_cutoffs + 1))).alias(
                "snapshots"
            )
        )
        .join(customers, "customer_id", "left_semi")
        .select("customer_id", inline("snapshots"))
        .where(col("shipped") > 0)
    )


def _build_feature_vector() -> Column:
    recency = col("silence")
    tenure = col("tenure")
    shipment_count = col("shipped")
    # Expected number of shipments since the last one, at the customer's historical rate.
    expected_shipments = recency * shipment_count / (tenure - recency + OUTCOME_DAYS)
    features = [
        recency,
        tenure,
        shipment_count,
        expected_shipments,
        *(f"last_{days}" for days in LOOKBACK_DAYS),
    ]
    return array_to_vector(array(*map(log1p, features)))


def run_customer_lapse_model(
    spark: SparkSession, data_dir: str, rehearsals: int = 3
) -> DataFrame:
    """Predict churn in the last 30 days of data, training on ``rehearsals`` earlier cutoffs."""
    customers, shipments = read_tables(spark, data_dir, "customers", "shipments")
    cutoff = latest_ship_date(shipments, ACTIVE_DAYS)
    return predict_churn(customers, shipments, cutoff, rehearsals)
