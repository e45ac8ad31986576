"""Test model fits against brute-force solutions and predictions against held-out outcomes."""

from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit

from freightloom.functions.status import is_completed
from freightloom.operators.views import (
    build_detail_view,
    build_flat_table,
    read_flat_view,
)
from freightloom.plans.models import adjusted_delay, delay_risk, forecast, lapse
from freightloom.plans.models.clusters import cluster_customers, run_customer_clusters
from freightloom.plans.models.freight_price import (
    fit_freight_price_model,
    run_freight_price_model,
)
from freightloom.plans.models.on_time_drop import (
    ATTRIBUTES,
    explain_on_time_drop,
    run_express_drop_drivers,
    run_on_time_drop_drivers,
)
from freightloom.plans.models.outliers import detect_margin_outliers
from freightloom.plans.warehouses.deliveries import run_overdue_shipments
from freightloom.sources.tables import read_tables
from tests.builders import (
    customer,
    make_dataframe,
    make_shipment,
    make_star_schema,
    collect_tuples,
    warehouse,
    write_tables,
)
from tests.comparison import run_duckdb_query

COMPLETED_SHIPMENTS_SQL = """
    select shipment_id, warehouse_id, customer_id, shipment_date < '2026-01-01' as is_past,
        delivery_status = 'Delayed' as late,
        (actual_transit_days - planned_transit_days)::double as y
    from shipments where delivery_status in ('Delivered', 'Delayed')
"""


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, data_sets):
    return str(data_sets / request.param)


def local(df):
    return df.toArrow().to_pandas()


def roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def mean_squared_error(predicted, actual):
    return ((predicted - actual.astype(float)) ** 2).mean()


def test_saved_delay_model_beats_baselines_on_holdout_shipments(
    spark, data_dir, tmp_path
):
    predictions = local(delay_risk.run_delay_risk_model(spark, data_dir, str(tmp_path)))
    is_holdout = is_completed() & (
        col("shipment_date") >= delay_risk.DEFAULT_TRAINED_UNTIL
    )
    outcome_columns = [
        "delivery_status",
        "delivery_date",
        "actual_transit_days",
        "on_time_flag",
    ]
    features_df = (
        read_flat_view(spark, data_dir).where(is_holdout).rows().drop(*outcome_columns)
    )
    rescored = local(
        delay_risk.DelayModel.load(spark, str(tmp_path)).score(features_df)
    )

    completed = run_duckdb_query(data_dir, COMPLETED_SHIPMENTS_SQL).to_pandas()
    train = completed[completed.is_past]
    scored = rescored.merge(predictions).merge(completed)
    warehouse_baseline = scored.warehouse_id.map(
        train.groupby("warehouse_id").late.mean()
    )
    delay_probability = scored.delay_probability
    is_late = scored.late
    predicted_delay = scored.predicted_days - scored.planned_transit_days.astype(float)
    assert len(scored) == len(predictions) == len(rescored) and is_late.equals(
        scored.was_delayed
    )
    assert (
        roc_auc(is_late, delay_probability)
        > roc_auc(is_late, warehouse_baseline) + 0.03
    )
    assert mean_squared_error(delay_probability, is_late) < mean_squared_error(
        train.late.mean(), is_late
    )
    assert mean_squared_error(predicted_delay, scored.y) < mean_squared_error(
        train.y.mean(), scored.y
    )


def test_open_shipments_are_scored_with_saved_model(spark, tmp_path):
    def write_dataset(name, rows):
        dimensions = {"warehouses": map(warehouse, (1, 2)), "customers": [customer()]}
        return write_tables(tmp_path / name, shipments=rows, **dimensions)

    training_rows = [make_shipment(n) for n in range(200)]
    training_rows += [
        make_shipment(n, "Delayed", warehouse=2, actual=7) for n in range(200, 400)
    ]
    model_dir = str(tmp_path / "model")
    scoring_dir = write_dataset(
        "today", [make_shipment(n, "In Transit", warehouse=n) for n in (1, 2)]
    )
    with pytest.raises(FileNotFoundError, match="no delay model"):
        delay_risk.run_open_shipment_risk(spark, scoring_dir, model_dir)

    delay_risk.run_delay_risk_model(
        spark, write_dataset("past", training_rows), model_dir, date(2026, 4, 1)
    )
    low_risk, high_risk = sorted(
        delay_risk.run_open_shipment_risk(spark, scoring_dir, model_dir).collect()
    )
    assert low_risk.delay_probability < 0.2 and high_risk.delay_probability > 0.8
    assert low_risk.predicted_days < 4 and high_risk.predicted_days > 6


def test_open_shipment_scores_account_for_elapsed_days(spark, data_sets):
    input_dir = str(data_sets / "sf0.1")
    scored = local(delay_risk.run_open_shipment_risk(spark, input_dir))
    in_transit = run_duckdb_query(
        input_dir, "from shipments where delivery_status = 'In Transit'"
    )
    overdue = scored[scored.is_overdue]
    assert sorted(scored.shipment_id) == sorted(in_transit["shipment_id"].to_pylist())
    assert set(overdue.shipment_id) == set(
        local(run_overdue_shipments(spark, input_dir)).shipment_id
    )
    assert (scored.predicted_days >= scored.elapsed_days).all()
    assert scored.is_overdue.equals(scored.delay_probability == 1)
    assert (overdue.predicted_days - overdue.elapsed_days).between(0.01, 30).all()


def test_transit_time_model_beats_planned_days_baseline(spark, data_sets):
    predictions = local(
        delay_risk.run_transit_time_model(spark, str(data_sets / "sf0.01"))
    ).astype(float)
    baseline_mse = mean_squared_error(
        predictions.planned_transit_days, predictions.actual_transit_days
    )
    assert (
        mean_squared_error(predictions.predicted_days, predictions.actual_transit_days)
        < baseline_mse
    )


@pytest.mark.parametrize(
    "history, expected",
    [([], [(0.5, 2.0), (0.5, 0.0)]), (["Delivered"] * 3, [(0.2, 2.0), (0.2, 3.0)])],
    ids=["no history", "one outcome"],
)
def test_delay_model_falls_back_on_insufficient_training_data(
    spark, tmp_path, history, expected
):
    def make_flat_df(rows):
        star = make_star_schema(spark, rows)
        return build_flat_table(star.shipments, star.warehouses, star.customers)

    model = delay_risk.train_delay_model(
        make_flat_df([make_shipment(0, s) for s in history]), str(tmp_path)
    )
    scored_df = model.score(
        make_flat_df(
            [make_shipment(n, planned=p, customer=9) for n, p in enumerate((2, -1))]
        )
    )
    predictions = collect_tuples(
        scored_df.orderBy("shipment_id"), "delay_probability", "predicted_days"
    )
    assert np.allclose(predictions, expected)


@pytest.mark.parametrize("source", ["sf0.01", "awkward", "600 warehouses"])
def test_adjusted_delays_match_ridge_solution(
    spark, data_sets, awkward_dir, tmp_path, source
):
    input_dir = awkward_dir if source == "awkward" else str(data_sets / source)
    if source == "600 warehouses":
        shipments = (
            make_shipment(n, warehouse=n % 600, customer=n % 71, actual=n % 9)
            for n in range(5000)
        )
        input_dir = write_tables(tmp_path, shipments=shipments)
    completed = run_duckdb_query(input_dir, COMPLETED_SHIPMENTS_SQL).to_pandas()
    ids = [completed[[name]].to_numpy() for name in ("warehouse_id", "customer_id")]
    design_matrix = np.hstack([column == np.unique(column) for column in ids]).astype(
        float
    )
    regularized_gram = design_matrix.T @ design_matrix + 10 * np.eye(
        design_matrix.shape[1]
    )
    effects = np.linalg.solve(
        regularized_gram, design_matrix.T @ (completed.y - completed.y.mean())
    )

    fitted_df = adjusted_delay.run_warehouse_adjusted_delay(spark, input_dir)
    result = local(fitted_df.orderBy("warehouse_id"))
    delays_by_warehouse = completed.groupby("warehouse_id").y
    assert list(result.shipments) == list(delays_by_warehouse.size())
    assert np.allclose(
        result.avg_delay_days, delays_by_warehouse.mean(), rtol=0, atol=1e-12
    )
    expected = completed.y.mean() + effects[: len(result)]
    assert np.allclose(result.adjusted_delay_days, expected, rtol=0, atol=1e-8)


def test_freight_price_model_matches_least_squares_solution(spark, data_dir):
    billed_shipments = run_duckdb_query(
        data_dir,
        """select customer_segment, 1.0::double as one, shipment_value_inr::double as value,
               planned_transit_days::double as days, freight_revenue_inr::double as revenue
           from shipments join customers using (customer_id)
           where delivery_status != 'Cancelled' and freight_revenue_inr > 0""",
    ).to_pandas()
    expected = {}
    for segment, group in billed_shipments.groupby("customer_segment"):
        coefficients, [rss], *_ = np.linalg.lstsq(
            group[["one", "value", "days"]], group.revenue
        )
        r_squared = 1 - rss / (group.revenue.var(ddof=0) * len(group))
        expected[segment] = pytest.approx(
            [len(group), *coefficients, r_squared], rel=1e-8
        )
    segment_fits = collect_tuples(run_freight_price_model(spark, data_dir))
    assert {segment: fit for segment, *fit in segment_fits} == expected


def test_price_coefficients_are_null_only_when_solution_is_not_unique(spark):
    points_by_segment = {
        "collinear": [("0.10", "0.1", 5), ("0.20", "0.3", 6), ("0.30", "0.5", 9)],
        "flat rate": [(1, 1, 5), (2, 1, 5), (1, 2, 5)],
        "nearly collinear": [(0, 0, 1), (10**9, 1, 2), ("2000000000.01", 2, 3)],
        "too few": [(1, 1, 5), (2, 3, 6)],
    }
    rows = [
        make_shipment(
            0, customer=customer_id, value=value, planned=days, revenue=revenue
        )
        for customer_id, segment in enumerate(points_by_segment)
        for value, days, revenue in points_by_segment[segment]
    ]
    customers = [
        customer(customer_id, segment=segment)
        for customer_id, segment in enumerate(points_by_segment)
    ]
    star = make_star_schema(spark, rows, customers=customers)
    assert sorted(
        collect_tuples(fit_freight_price_model(star.shipments, star.customers))
    ) == [
        ("collinear", 3, None, None, None, None),
        ("flat rate", 3, 5, 0, 0, None),
        ("nearly collinear", 3, 1, 0, 1, 1),
        ("too few", 2, None, None, None, None),
    ]


def test_margin_outliers_include_masked_values_and_exclude_values_at_threshold(spark):
    margins = {1: [20] * 30 + [900, 25], 2: [20] * 9 + [30]}
    rows = [
        make_shipment(0, warehouse=warehouse_id, margin=margin)
        for warehouse_id in margins
        for margin in margins[warehouse_id]
    ]
    outliers_df = detect_margin_outliers(make_dataframe(spark, "shipments", rows)).drop(
        "shipment_id"
    )
    assert sorted(collect_tuples(outliers_df)) == [(1, "25.00", 2), (1, "900.00", 1)]


def test_forecast_beats_trailing_mean_without_data_leakage(spark, data_sets):
    shipments, warehouses = read_tables(
        spark, str(data_sets / "sf0.1"), "shipments", "warehouses"
    )
    backtest = local(forecast.backtest_forecast(shipments, warehouses))
    start = backtest.date.min()
    shipment_date = col("shipment_date")
    recent_df = shipments.where(
        shipment_date.between(start - timedelta(28), start - timedelta(1))
    )
    baseline = (
        backtest.warehouse_id.map(
            dict(collect_tuples(recent_df.groupBy("warehouse_id").count()))
        )
        / 28
    )

    assert (
        len(backtest) == 28 * warehouses.count()
        and (backtest.forecast_shipments >= 0).all()
    )
    forecast_mse = mean_squared_error(
        backtest.forecast_shipments, backtest.actual_shipments
    )
    assert forecast_mse < 0.7 * mean_squared_error(
        baseline.fillna(0), backtest.actual_shipments
    )
    without_future_data = local(
        forecast.forecast_volume(
            shipments.where(shipment_date < start), warehouses, start
        )
    )
    assert len(without_future_data.merge(backtest)) == len(backtest)


def test_churn_model_beats_recency_baseline(spark, data_dir):
    ground_truth = run_duckdb_query(
        data_dir,
        """select customer_id, min(age) filter (age > 30) as recency, min(age) > 30 as lapsed
           from (select *, max(shipment_date) over () - shipment_date as age from shipments)
           semi join customers using (customer_id) group by all having recency is not null""",
    ).to_pandas()
    predictions = local(lapse.run_customer_lapse_model(spark, data_dir))
    joined = ground_truth.merge(predictions)
    assert len(joined) == len(ground_truth) == len(predictions)
    model_scores = joined.lapse_probability
    recency_scores = joined.recency
    assert roc_auc(joined.lapsed, model_scores) > roc_auc(joined.lapsed, recency_scores)
    assert model_scores.mean() == pytest.approx(joined.lapsed.mean(), abs=0.05)


@pytest.mark.parametrize("days", [38, 45, 60, 75, 120, 125])
def test_churn_model_beats_recency_baseline_with_short_history(spark, data_sets, days):
    customers, shipments = read_tables(
        spark, str(data_sets / "sf0.1"), "customers", "shipments"
    )
    cutoff = date(2026, 3, 1)
    shipment_date = col("shipment_date")
    recent_df = shipments.where(shipment_date > cutoff + timedelta(30 - days))
    recency = datediff(lit(cutoff), F.max(shipment_date)).alias("recency")
    recency_df = (
        recent_df.where(shipment_date < cutoff).groupBy("customer_id").agg(recency)
    )
    joined = local(lapse.predict_churn(customers, recent_df, lit(cutoff))).merge(
        local(recency_df)
    )
    model_scores = joined.lapse_probability
    recency_scores = joined.recency
    assert roc_auc(joined.lapsed, model_scores) > roc_auc(joined.lapsed, recency_scores)
    assert model_scores.mean() == pytest.approx(joined.lapsed.mean(), abs=0.1)


def test_churn_predictions_ignore_data_on_or_after_cutoff(spark, awkward_dir):
    customers, shipments = read_tables(spark, awkward_dir, "customers", "shipments")
    cutoff = lit(date(2026, 3, 1))
    with_future_data, without_future_data = (
        dict(collect_tuples(lapse.predict_churn(customers, df, cutoff).drop("lapsed")))
        for df in (shipments, shipments.where(col("shipment_date") < cutoff))
    )
    assert with_future_data == pytest.approx(without_future_data, abs=1e-6)


def test_clusters_converge_with_lower_inertia_than_median_split(spark, data_dir):
    result = local(run_customer_clusters(spark, data_dir))
    features = result[["log_shipments", "log_avg_revenue", "log_recency"]]
    features = features / features.std(ddof=0)

    def compute_inertia(groups):
        return (
            ((features - features.groupby(groups).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(result.cluster).mean().to_numpy()
    nearest_centroid = (
        ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    above_median = features > features.median()
    assert sorted(set(result.cluster)) == [0, 1, 2, 3]
    assert (nearest_centroid == result.cluster).mean() > 0.98
    assert compute_inertia(result.cluster) < compute_inertia(
        [above_median.log_shipments, above_median.log_avg_revenue]
    )


def test_cluster_features_are_computed_from_billed_shipments(spark):
    rows = [
        make_shipment(1, revenue=30),
        make_shipment(2, day="2026-02-01", revenue=10),
    ]
    star = make_star_schema(
        spark, [*rows, make_shipment(3, day="2026-03-09", customer=2)]
    )
    customer_df = cluster_customers(star.customers, star.shipments).where(
        "customer_id = 1"
    )
    [features] = collect_tuples(
        customer_df, "log_shipments", "log_avg_revenue", "log_recency"
    )
    assert features == pytest.approx(np.log([2, 20, 8]))


@pytest.mark.parametrize("revenues, clusters", [([5, 5, 5], 1), ([5, 5, 900], 2)])
def test_cluster_count_does_not_exceed_distinct_feature_vectors(
    spark, revenues, clusters
):
    star = make_star_schema(
        spark, [make_shipment(n, customer=n, revenue=r) for n, r in enumerate(revenues)]
    )
    assignments = collect_tuples(
        cluster_customers(star.customers, star.shipments), "cluster"
    )
    assert len(set(assignments)) == clusters


@pytest.fixture(scope="module")
def bad_fridays(spark):
    """Two matching months, except all of warehouse 2's Friday shipments are delayed in March."""
    rows = []
    for month, day, warehouse_id, customer_id in product(
        (2, 3), range(1, 29), (1, 2, 3), range(4)
    ):
        shipment_date = date(2026, month, day)
        is_late = customer_id == 0 or (
            month,
            warehouse_id,
            shipment_date.weekday(),
        ) == (3, 2, 4)
        status = "Delayed" if is_late else "Delivered"
        rows.append(
            make_shipment(
                len(rows),
                status,
                day=shipment_date,
                warehouse=warehouse_id,
                customer=customer_id,
            )
        )
    customers = [
        customer(n, segment=f"S{n % 2}", region=f"R{n // 2}") for n in range(4)
    ]
    return build_detail_view(make_star_schema(spark, rows, customers=customers))


def test_injected_on_time_drop_is_attributed_to_its_driver(bad_fridays):
    [main_driver] = collect_tuples(
        explain_on_time_drop(bad_fridays).where("is_main_driver")
    )
    assert main_driver[:8] == (1, "2026-03-01", "Hub 2", None, None, "Friday", 16, 16)
    assert main_driver[8:11] == pytest.approx([75, 0, 75 / 21]) and main_driver[11] > 4
    assert main_driver[12:15] == pytest.approx([16, 75 / 21, 100])


def test_overlapping_drivers_report_full_metrics_without_double_attribution(spark):
    rows = []
    for month, day, warehouse_id, customer_id in product(
        (2, 3), range(1, 29), range(6), range(4)
    ):
        shipment_date = date(2026, month, day)
        status = (
            "Delayed"
            if month == 3 and (warehouse_id == 2 or shipment_date.weekday() == 4)
            else "Delivered"
        )
        rows.append(
            make_shipment(
                len(rows),
                status,
                day=shipment_date,
                warehouse=warehouse_id,
                customer=customer_id,
            )
        )
    drivers_df = explain_on_time_drop(
        build_detail_view(make_star_schema(spark, rows))
    ).where("is_main_driver")
    columns = (
        "warehouse_name",
        "ship_weekday",
        "rated_shipments",
        "on_time_pct",
        "credited_shipments",
    )
    assert collect_tuples(drivers_df, *columns) == [
        ("Hub 2", None, 112, 0, 112),
        (None, "Friday", 96, 0, 80),
    ]


def test_slice_metrics_match_source_rows_and_shares_sum_to_100(spark, data_sets):
    input_dir = str(data_sets / "sf0.1")
    slices = local(run_on_time_drop_drivers(spark, input_dir))
    shipments = run_duckdb_query(
        input_dir,
        f"""select *, warehouses.region || ' > ' || customers.region as lane,
                day_of_week as ship_weekday,
                datediff('month', date '{slices.ship_month[0]}', shipment_date) as months
            from shipments join warehouses using (warehouse_id) join customers using (customer_id)
            join date_dim on date = shipment_date
            where months in (-1, 0) and on_time_flag is not null""",
    ).to_pandas()
    assert (
        slices.credited_share_pct.sum() == pytest.approx(100)
        and (slices.z_score < 4).all()
    )
    for _, slice_row in slices.iterrows():
        filters = slice_row[list(ATTRIBUTES)].dropna()
        flags_by_month = (
            shipments[(shipments[filters.index] == filters).all(axis=1)]
            .groupby("months")
            .on_time_flag
        )
        assert list(flags_by_month.size()) == [
            slice_row.previous_rated_shipments,
            slice_row.rated_shipments,
        ]
        assert np.allclose(
            100 * flags_by_month.mean(),
            [slice_row.previous_on_time_pct, slice_row.on_time_pct],
        )


def test_express_on_time_drop_has_significant_driver(spark, data_sets):
    top_driver = run_express_drop_drivers(spark, str(data_sets / "sf0.1")).first()
    assert top_driver.ship_month == date(2025, 4, 1)
    assert top_driver.z_score > 10 and top_driver.credited_share_pct > 50


def test_month_without_on_time_drop_returns_no_drivers(bad_fridays):
    assert explain_on_time_drop(bad_fridays.where(col("warehouse_id") != 2)).isEmpty()
    assert explain_on_time_drop(bad_fridays, date(2026, 2, 1)).isEmpty()
