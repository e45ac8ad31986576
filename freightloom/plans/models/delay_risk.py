"""Predict a shipment's delay probability and the resulting expected transit time.

The model is a logistic scorecard: the log-odds are an intercept plus one weight per factor level
and one for the customer. MLlib fits the factor weights on counts per combination of levels, whose
cardinality does not grow with the fact table. Customer cardinality does, so customer weights are
computed in one aggregation over the factor model's residuals and kept in a table.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date
from math import log

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    datediff,
    exp,
    floor,
    get,
    greatest,
    least,
    lit,
    month,
    sort_array,
    weekday,
    when,
)

from freightloom.functions.arithmetic import ratio, zero_if_null
from freightloom.functions.dates import planned_whole_days
from freightloom.functions.status import DELAYED, IN_TRANSIT, has_status, is_completed
from freightloom.operators.lookup import lookup
from freightloom.operators.reshape import add_up
from freightloom.operators.views import (
    select_customer_attributes,
    build_flat_view,
    latest_ship_date,
    read_flat_view,
    select_warehouse_attributes,
)
from freightloom.sources.outputs import Output
from freightloom.sources.scratch import materialize, create_scratch_folder
from freightloom.sources.tables import read_tables

DEFAULT_TRAINED_UNTIL = date(2026, 1, 1)
# Inverse prior variance of a weight; shrinks weights with few observations towards zero.
PRIOR_PRECISION = 8.0
# Planned transit times of this many days or more are bucketed into one level.
LONG_PLAN_DAYS = 7
# Remaining transit time is estimated for each day overdue, up to this many days.
OVERRUN_DAYS = 30


@dataclass(frozen=True)
class Baseline:
    """Global model parameters shared by all shipments. The defaults represent an untrained model.

    ``days_left[n]`` is the mean remaining time of delayed shipments more than n days overdue.
    """

    log_odds: float = 0.0
    usual_plan_days: float = 0.0
    overrun_if_punctual: float = 0.0
    overrun_if_delayed: float = 0.0
    days_left: Sequence[float] = ()


@dataclass(frozen=True)
class DelayModel:
    """A trained scorecard. Unseen levels and customers get a weight of zero."""

    baseline: Baseline
    factor_weights: DataFrame
    customer_weights: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "DelayModel":
        """Load the latest model that ``train_delay_model`` published to ``model_dir``."""
        output = Output(spark, model_dir)
        if "baseline" not in output.notes:
            raise FileNotFoundError(f"There is no delay model in {model_dir}.")
        weights = map(output.read, ("factor_weights", "customer_weights"))
        return cls(Baseline(**output.notes["baseline"]), *weights)

    def score(self, flat_df: DataFrame) -> DataFrame:
        """Add ``delay_probability`` and ``predicted_days`` using features known at dispatch."""
        baseline = self.baseline
        customer_weights = self.customer_weights
        df = _with_log_odds(flat_df, baseline.log_odds, self.factor_weights)
        df = lookup(
            df, customer_weights, ["customer_id"], row_id="shipment_id", how="left"
        )
        delay_prob = col("delay_probability")
        planned_days = when(_has_plan(), col("planned_transit_days")).otherwise(
            baseline.usual_plan_days
        )
        overrun = (
            delay_prob * baseline.overrun_if_delayed
            + (1 - delay_prob) * baseline.overrun_if_punctual
        )
        return df.select(
            *flat_df.columns,
            _sigmoid(col("log_odds") + zero_if_null("weight")).alias(
                "delay_probability"
            ),
        ).withColumn("predicted_days", greatest(planned_days + overrun, lit(0.0)))

    def score_under_way(self, flat_df: DataFrame, as_of: Column) -> DataFrame:
        """Apply ``score`` to in-transit shipments and add ``elapsed_days`` and ``is_overdue``.

        On-time shipments take their planned time, so being in transit before then carries no
        signal. Once overdue, a shipment has delay probability 1 and its remaining time is estimated
        from past shipments that were equally overdue. Predictions are floored at the elapsed days.
        """
        baseline = self.baseline
        elapsed = col("elapsed_days")
        is_overdue = col("is_overdue")
        days_overdue = floor(elapsed - col("planned_transit_days")).cast("int")
        remaining_days = get(
            lit(list(baseline.days_left)).cast("array<double>"), days_overdue
        )
        overdue_prediction = elapsed + coalesce(
            remaining_days, lit(baseline.overrun_if_delayed)
        )
        predicted_days = when(is_overdue, overdue_prediction).otherwise(
            col("predicted_days")
        )
        delay_prob = when(is_overdue, 1.0).otherwise(col("delay_probability"))
        return (
            self.score(flat_df)
            .withColumn("elapsed_days", datediff(as_of, "shipment_date"))
            .withColumn("is_overdue", elapsed >= planned_whole_days())
            .withColumns(
                {
                    "predicted_days": greatest(predicted_days, elapsed),
                    "delay_probability": delay_prob,
                }
            )
        )


def train_delay_model(completed_df: DataFrame, model_dir: str) -> DelayModel:
    """Train on delivered and delayed rows of the flat table and publish the model."""
    output = Output(completed_df.sparkSession, model_dir)
    baseline, weights = _fit_factors(completed_df)
    factor_weights = _weights_to_dataframe(output.spark, weights)

    # One Newton step from zero for each customer's weight, with the factors held fixed.
    delay_prob = _sigmoid(col("log_odds"))
    residual_sum = F.sum(_was_delayed().cast("int") - delay_prob)
    hessian = F.sum(delay_prob * (1 - delay_prob))
    customer_weights = (
        _with_log_odds(completed_df, baseline.log_odds, factor_weights)
        .groupBy("customer_id")
        .agg((residual_sum / (hessian + PRIOR_PRECISION)).alias("weight"))
    )
    output.replace_all(
        {"factor_weights": factor_weights, "customer_weights": customer_weights}
    )
    output.notes["baseline"] = asdict(baseline)
    output.publish()
    return DelayModel.load(output.spark, model_dir)


def _build_factor_columns() -> dict[str, Column]:
    rounded_days = F.round("planned_transit_days").cast("int")
    return {
        "warehouse": col("warehouse_id"),
        "leaves_region": (col("warehouse_region") != col("customer_region")).cast(
            "int"
        ),
        "weekday": weekday("shipment_date"),
        "month": month("shipment_date"),
        "plan": least(greatest(rounded_days, lit(0)), lit(LONG_PLAN_DAYS)),
    }


def _fit_factors(completed_df: DataFrame) -> tuple[Baseline, dict[str, float]]:
    """Fit the baseline and a weight for each observed ``factor=level``."""
    factors = _build_factor_columns()
    delayed = col("delayed")
    days_late = ceil(col("actual_transit_days") - col("planned_transit_days"))
    days_late = least(greatest(days_late, lit(0)), lit(OVERRUN_DAYS))
    counts_df = completed_df.groupBy(
        *(level.alias(name) for name, level in factors.items()),
        _was_delayed().cast("int").alias("delayed"),
        when(_was_delayed() & _has_plan(), days_late).cast("int").alias("late_by"),
    ).agg(
        count(lit(1)).alias("shipments"),
        count_if(_has_plan()).alias("planned"),
        F.sum(when(_has_plan(), col("planned_transit_days"))).alias("planned_days"),
        F.sum(when(_has_plan(), col("actual_transit_days"))).alias("actual_days"),
    )
    levels = array(*(concat_ws("=", lit(name), name) for name in factors))
    factor_stats_df = materialize(counts_df, "delay-cells").withColumn("levels", levels)
    overrun = col("actual_days") - col("planned_days")

    def compute_mean_days(total_days: Column, weight: Column) -> Column:
        return zero_if_null(
            ratio(F.sum(total_days * weight), F.sum(col("planned") * weight))
        )

    delayed_count, on_time_count, vocabulary, *transit_stats = factor_stats_df.agg(
        zero_if_null(F.sum(col("shipments") * delayed)),
        zero_if_null(F.sum(col("shipments") * (1 - delayed))),
        sort_array(
            concat(*(collect_set(get("levels", i)) for i in range(len(factors))))
        ),
        compute_mean_days(col("planned_days"), lit(1)),
        compute_mean_days(overrun, 1 - delayed),
        compute_mean_days(overrun, delayed),
    ).first()
    transit_stats.append(_estimate_remaining_days(factor_stats_df, overrun))
    if not (delayed_count and on_time_count):
        return (
            Baseline(log((delayed_count + 1) / (on_time_count + 1)), *transit_stats),
            {},
        )

    one_hot_encoder = CountVectorizerModel.from_vocabulary(
        vocabulary, "levels", "features"
    )
    model = LogisticRegression(
        labelCol="delayed",
        weightCol="shipments",
        regParam=PRIOR_PRECISION / (delayed_count + on_time_count),
        standardization=False,
    ).fit(
        one_hot_encoder.transform(
            add_up(factor_stats_df, ["levels", "delayed"], ["shipments"])
        )
    )
    return Baseline(model.intercept, *transit_stats), dict(
        zip(vocabulary, model.coefficients.toArray())
    )


def _estimate_remaining_days(
    factor_stats_df: DataFrame, overrun: Column
) -> list[float]:
    by_days_late = factor_stats_df.where(col("late_by") > 0).groupBy("late_by")
    buckets = by_days_late.agg(
        F.sum("planned"), F.sum(overrun).cast("double")
    ).collect()
    remaining_days = []
    while buckets := [
        bucket for bucket in buckets if bucket.late_by > len(remaining_days)
    ]:
        _, shipment_counts, overruns = zip(*buckets)
        remaining_days.append(
            sum(overruns) / sum(shipment_counts) - len(remaining_days)
        )
    return remaining_days


def _weights_to_dataframe(spark: SparkSession, weights: dict[str, float]) -> DataFrame:
    factor_levels = [name.split("=") for name in weights]
    columns = {
        "factor": pa.array([factor for factor, _ in factor_levels], pa.string()),
        "level": pa.array([int(level) for _, level in factor_levels], pa.int64()),
        "weight": pa.array(weights.values(), pa.float64()),
    }
    return spark.createDataFrame(pa.table(columns))


def _with_log_odds(
    df: DataFrame, intercept: float, factor_weights: DataFrame
) -> DataFrame:
    df = df.withColumn("log_odds", lit(intercept))
    for name, level in _build_factor_columns().items():
        weights = factor_weights.where(col("factor") == name).drop("factor")
        df = df.withColumn("level", level.cast("long"))
        df = lookup(df, weights, ["level"], row_id="shipment_id", how="left")
        df = df.withColumn("log_odds", col("log_odds") + zero_if_null("weight"))
        df = df.drop("level", "weight")
    return df


def _was_delayed() -> Column:
    return has_status(DELAYED)


def _has_plan() -> Column:
    return col("planned_transit_days") > 0


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _backtest(
    spark: SparkSession, data_dir: str, model_dir: str | None, cutoff: date
) -> DataFrame:
    completed_view = read_flat_view(spark, data_dir).where(is_completed())
    is_training = col("shipment_date") < cutoff
    model_dir = model_dir or create_scratch_folder(spark, "delay-model")
    model = train_delay_model(completed_view.where(is_training).rows(), model_dir)
    return model.score(completed_view.where(~is_training).rows())


def run_delay_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trained_until: date = DEFAULT_TRAINED_UNTIL,
) -> DataFrame:
    """Train and save the delay model on shipments before the cutoff, then score the holdout set."""
    scored_df = _backtest(spark, data_dir, output_dir, trained_until)
    return scored_df.select(
        "shipment_id", _was_delayed().alias("was_delayed"), "delay_probability"
    )


def run_transit_time_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trained_until: date = DEFAULT_TRAINED_UNTIL,
) -> DataFrame:
    """Predict transit time for holdout shipments as planned days plus the expected overrun."""
    scored_df = _backtest(spark, data_dir, output_dir, trained_until)
    return scored_df.select(
        "shipment_id", "planned_transit_days", "actual_transit_days", "predicted_days"
    )


def run_open_shipment_risk(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict delay risk and transit time for in-transit shipments with a saved or new model.

    Both predictions account for elapsed transit time. A shipment with an unknown warehouse or
    customer is scored without that factor.
    """
    tables = read_tables(spark, data_dir, "shipments", "warehouses", "customers")
    shipments, warehouses, customers = tables
    if model_dir is None:
        model_dir = create_scratch_folder(spark, "delay-model")
        train_delay_model(
            build_flat_view(*tables).where(is_completed()).rows(), model_dir
        )
    model = DelayModel.load(spark, model_dir)
    in_transit_df = shipments.where(has_status(IN_TRANSIT))
    for dim_df in (
        select_customer_attributes(customers),
        select_warehouse_attributes(warehouses),
    ):
        in_transit_df = lookup(
            in_transit_df, dim_df, dim_df.columns[:1], row_id="shipment_id", how="left"
        )
    return model.score_under_way(in_transit_df, latest_ship_date(shipments)).select(
        "shipment_id",
        "warehouse_name",
        "customer_name",
        "shipment_date",
        "planned_transit_days",
        "elapsed_days",
        "is_overdue",
        "predicted_days",
        "delay_probability",
    )
