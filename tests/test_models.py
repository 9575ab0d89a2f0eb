"""Evaluate the models on holdout data and against brute-force calculations."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.support import create_df, rows_of
from tillhouse.models import queries
from tillhouse.models.cancellations import predict_cancellation_risk
from tillhouse.models.demand import HORIZON_DAYS, forecast_demand
from tillhouse.models.segments import NUM_SEGMENTS, segment_buyers
from tillhouse.plans.star import read_tables


@pytest.fixture
def large_export(data_dir):
    return data_dir / "sf0.1"


class TestSegments:
    def test_finds_five_compact_clusters(self, spark, large_export):
        buyers_pdf = queries.customer_segments(spark, str(large_export)).toPandas()
        features = np.column_stack(
            [
                buyers_pdf.recency_days,
                np.log(buyers_pdf[["orders", "sales_amount"]].astype(float)),
            ]
        )
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        assert set(buyers_pdf.segment) == set(range(NUM_SEGMENTS))

        centroids = np.array(
            [
                features[buyers_pdf.segment == segment].mean(axis=0)
                for segment in range(NUM_SEGMENTS)
            ]
        )
        squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == buyers_pdf.segment).mean() >= 0.95
        assert ((features - centroids[buyers_pdf.segment]) ** 2).sum() <= 0.35 * (
            features**2
        ).sum()

    @pytest.mark.parametrize("recencies", [[3], [3] * 7, [3, 9], [3, 9, 20] * 9])
    def test_buyers_with_identical_features_share_a_segment(self, spark, recencies):
        rfm_rows = [(days, 7, 0.1) for days in recencies]
        segmented_df = segment_buyers(
            create_df(
                spark, rfm_rows, "recency_days int, orders bigint, sales_amount double"
            )
        )
        assignments = set(rows_of(segmented_df, "segment", "recency_days"))
        assert len(assignments) == len(dict(assignments)) == len(set(recencies))


class TestCancellationRisk:
    @pytest.fixture
    def tables(self, spark, awkward_export):
        return read_tables(
            spark,
            str(awkward_export),
            "silver.orders",
            "gold.dim_product",
            "gold.dim_store",
        )

    def test_holdout_predictions_meet_auc_and_calibration_thresholds(
        self, spark, large_export
    ):
        scored_pdf = queries.order_cancellation_risk(
            spark, str(large_export)
        ).toPandas()
        cancelled_count = scored_pdf.cancelled.sum()
        delivered_count = (~scored_pdf.cancelled).sum()
        roc_auc = (
            scored_pdf.risk.rank()[scored_pdf.cancelled].mean()
            - (cancelled_count + 1) / 2
        ) / delivered_count
        assert roc_auc >= 0.67
        assert abs(scored_pdf.risk.mean() - scored_pdf.cancelled.mean()) <= 0.03

    def test_holdout_labels_do_not_leak_into_predictions(self, tables):
        orders_df, *dimension_dfs = tables
        relabeled_status = expr(
            "if(order_date >= '2026-04-01' AND order_status = 'Delivered', 'Cancelled', order_status)"
        )
        risks, risks_if_cancelled = (
            dict(
                rows_of(
                    predict_cancellation_risk(
                        df, *dimension_dfs, queries.TRAINING_CUTOFF
                    ),
                    "order_id",
                    "risk",
                )
            )
            for df in (
                orders_df,
                orders_df.withColumn("order_status", relabeled_status),
            )
        )
        assert risks and all(0 <= risk <= 1 for risk in risks.values())
        assert risks_if_cancelled == pytest.approx(risks, abs=1e-6)

    @pytest.mark.parametrize(
        ("lesson", "risk"), [("nothing", 0.5), ("Delivered", 0), ("Cancelled", 1)]
    )
    def test_empty_or_single_class_training_set_yields_constant_risk(
        self, tables, lesson, risk
    ):
        orders_df, *dimension_dfs = tables
        filtered_df = orders_df.where(
            f"order_date >= '2026-04-01' OR order_status = '{lesson}'"
        )
        assert set(
            rows_of(
                predict_cancellation_risk(
                    filtered_df, *dimension_dfs, queries.TRAINING_CUTOFF
                ),
                "risk",
            )
        ) == {(risk,)}


class TestDemandForecast:

    def test_forecasts_are_finite_and_non_negative(self, on_each_export):
        def check_forecasts(spark, export):
            forecasts = rows_of(
                queries.store_demand_forecast(spark, str(export)), "forecast_orders"
            )
            assert all(0 <= forecast < math.inf for (forecast,) in forecasts)

        on_each_export(check_forecasts)

    @pytest.mark.parametrize("earlier_days", [0, 70])
    def test_forecast_uses_only_data_before_horizon(self, spark, earlier_days):
        daily_orders_df = spark.range(earlier_days + HORIZON_DAYS).selectExpr(
            "1 AS store_id",
            "DATE '2026-01-01' + int(id) AS sales_date",
            f"if(id < {earlier_days}, id % 7, 999) AS orders",
        )
        forecasts = rows_of(
            forecast_demand(
                daily_orders_df, daily_orders_df.selectExpr("sales_date AS full_date")
            )
        )
        expected = [day % 7 if earlier_days else 0 for day in range(HORIZON_DAYS)]
        assert [forecast for *_, forecast in forecasts] == pytest.approx(expected)
