"""Brute-force and holdout tests for season fitting, clustering, forecasts and recommendations."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import create_df, collect_sorted_rows, run_sql, sale, write_tables
from tillroll import PERIOD_CUTS, DateRange
from tillroll.plans import forecast
from tillroll.plans.recommendations import (
    recommend_items,
    recommend_items_for_stores,
    recommendation_hit_rate,
)
from tillroll.plans.seasons import fit_sales_seasons, find_least_squares_breakpoints
from tillroll.plans.store_models import (
    cluster_stores_by_season,
    fit_revenue_to_floor_space,
)
from tillroll.sources.schemas import TABLE_SCHEMAS
from tillroll.sources.tables import read_sales


def create_sales_df(spark, rows):
    return create_df(spark, TABLE_SCHEMAS["store_sales"], rows)


class TestSeasons:
    @settings(deadline=None, derandomize=True, database=None)
    @given(st.lists(st.integers(-2, 3), min_size=6, max_size=12), st.integers(1, 3))
    def test_returns_earliest_optimal_breakpoints(self, values, n_segments):
        def sum_squared_errors(bounds):
            segments = [values[start:end] for start, end in pairwise(bounds)]
            return sum(
                (x - Fraction(sum(segment), len(segment))) ** 2
                for segment in segments
                for x in segment
            )

        candidates = (
            [0, *splits, len(values)]
            for splits in combinations(range(len(values)), n_segments - 1)
        )
        valid_candidates = [
            bounds
            for bounds in candidates
            if all(b - a >= 2 for a, b in pairwise(bounds))
        ]
        assert find_least_squares_breakpoints(values, n_segments, 2) == min(
            valid_candidates, key=sum_squared_errors
        )

    def test_recovers_synthetic_seasons(self, spark, tmp_path):
        levels = [4] * 5 + [None] * 3 + [-2] * 4
        rows = [
            sale(date=day, with_tax=level) for day, level in enumerate(levels, start=10)
        ] * 2
        rows += [sale(with_tax=99), sale(date=9, with_tax=99)]
        data_dir = write_tables(tmp_path, store_sales=rows)
        seasons_df = fit_sales_seasons(
            spark, data_dir, dates=DateRange(10, 21), periods=3, min_days=2
        )
        assert collect_sorted_rows(seasons_df) == [
            (0, 10, 14, 8.0),
            (1, 15, 17, 0.0),
            (2, 18, 21, -4.0),
        ]

    def test_empty_input_uses_earliest_breakpoints(self, spark, empty_dir):
        seasons = collect_sorted_rows(fit_sales_seasons(spark, empty_dir))
        assert [last_day - first_day + 1 for _, first_day, last_day, _ in seasons] == [
            14,
            14,
            14,
            14,
            447,
        ]

    def test_rejects_range_too_short_for_segments(self):
        with pytest.raises(ValueError, match="don't hold"):
            find_least_squares_breakpoints([1, 2, 3], 2, 2)


class TestClusters:
    @staticmethod
    def least_cost(points, n_init=100):
        rng, costs = np.random.default_rng(0), []
        for _ in range(n_init):
            centroids = rng.permutation(np.unique(points, axis=0))[:4]
            for _ in range(30):
                squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
                labels = squared_distances.argmin(axis=1)
                centroids = np.array(
                    [points[labels == label].mean(axis=0) for label in set(labels)]
                )
            costs.append(squared_distances.min(axis=1).sum())
        return min(costs)

    @pytest.mark.parametrize("data_dir", ["small", "typical", "odd"], indirect=True)
    def test_clustering_converges_to_near_optimal_cost(self, spark, data_dir):
        rows = collect_sorted_rows(cluster_stores_by_season(spark, data_dir))
        points = np.array([row[1:6] for row in rows])
        labels = np.array([row[6] for row in rows])
        assert set(labels) == {0, 1, 2, 3}
        assert points.sum(axis=1) == pytest.approx(1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(4)]
        )
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        assigned_distances = distances[np.arange(len(rows)), labels]
        assert (assigned_distances - distances.min(axis=1)).max() <= 0.01
        assert (assigned_distances**2).sum() <= 1.25 * self.least_cost(points)

    @pytest.mark.parametrize("profiles", [0, 1, 4])
    def test_up_to_k_similar_profiles_get_separate_clusters(
        self, spark, tmp_path, profiles
    ):
        stores = range(3 * profiles)
        rows = [sale(store=store, date=0, paid=100) for store in stores]
        rows += [
            sale(store=store, date=PERIOD_CUTS[3], paid=store // 3) for store in stores
        ]
        rows += [sale(store=0, date=0, paid=-50), sale(store=99, paid=5)]
        actual = collect_sorted_rows(
            cluster_stores_by_season(spark, write_tables(tmp_path, store_sales=rows))
        )
        assert [row[5] for row in actual] == [
            store // 3 / (100 + store // 3) for store in stores
        ]
        assert (
            len({row[6] for row in actual})
            == len({row[1:] for row in actual})
            == profiles
        )


def test_regression_predicts_geometric_mean_when_floor_space_is_constant(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        store_sales=[
            sale(date=2451500, store=store, paid=10**store) for store in (1, 2, 3)
        ],
        store=[{"s_store_sk": store, "s_floor_space": 777} for store in (1, 2, 3)],
    )
    fitted = collect_sorted_rows(fit_revenue_to_floor_space(spark, data_dir))
    assert np.array([row[3:] for row in fitted]) == pytest.approx(
        np.array([(0, 100, 0.1), (0, 100, 1), (0, 100, 10)])
    )


class TestForecast:
    @pytest.mark.parametrize(
        ("data_dir", "most"), [("small", 1.0), ("large", 0.9)], indirect=["data_dir"]
    )
    def test_outperforms_baseline_on_holdout(self, spark, data_dir, most):
        rmse = dict(
            forecast.forecast_accuracy(spark, data_dir)
            .select("model", "rmse")
            .collect()
        )
        assert rmse["forecast"] ** 2 <= most * rmse["baseline"] ** 2

    @pytest.mark.parametrize(
        "data_dir", ["typical", "odd", "extreme", "empty"], indirect=True
    )
    def test_covers_full_horizon_for_every_known_store(self, spark, data_dir):
        query = """
            WITH counted AS (
                SELECT ss_store_sk AS store, ss_sold_date_sk AS day, ss_net_paid AS paid
                FROM store_sales WHERE store IS NOT NULL AND paid IS NOT NULL
            ), stores AS (
                SELECT store, coalesce(sum(paid) FILTER (day >= 2451823), 0) / 28 AS baseline
                FROM counted WHERE day < 2451851 GROUP BY store
            )
            SELECT store, day, coalesce(sum(paid), 0), baseline
            FROM (SELECT *, unnest(range(2451851, 2451879)) AS day FROM stores)
            LEFT JOIN counted USING (store, day) GROUP BY ALL"""
        expected = run_sql(data_dir, query)[1]
        forecasts = collect_sorted_rows(
            forecast.forecast_store_revenue(spark, data_dir)
        )
        assert [row[:3] for row in forecasts] == [row[:3] for row in expected]
        assert [row[3] for row in forecasts] == pytest.approx(
            [row[3] for row in expected]
        )
        assert all(math.isfinite(row[4]) for row in forecasts)

    def test_future_sales_do_not_leak_into_forecast(self, spark, typical_dir):
        sales_df = read_sales(spark, typical_dir)
        horizon = forecast.HIGH_SEASON_START
        history_df = sales_df.filter(
            F.col("ss_sold_date_sk") < horizon.start
        ).repartition(5)
        full_df, history_only_df = (
            forecast.forecast_stores(df, horizon) for df in (sales_df, history_df)
        )
        assert collect_sorted_rows(full_df.drop("actual")) == collect_sorted_rows(
            history_only_df.drop("actual")
        )

    def test_learns_seasonality_weekday_effect_and_store_closure(self, spark):
        def daily_revenue(day):
            return (300 if day % 364 < 56 else 100) * (2 if day % 7 == 5 else 1)

        rows = [sale(store=1, date=day, paid=daily_revenue(day)) for day in range(756)]
        rows += [sale(store=2, date=day, paid=1) for day in range(700)]
        forecasts = forecast.forecast_stores(
            create_sales_df(spark, rows), DateRange(728, 755)
        ).collect()
        assert len(forecasts) == 56
        for row in forecasts:
            assert row.forecast == pytest.approx(float(row.actual), rel=0.02, abs=0.01)

    def test_short_history_forecasts_observed_level(self, spark):
        rows = [sale(store=1, date=day, paid=10) for day in range(97, 100)]
        forecast_df = forecast.forecast_stores(
            create_sales_df(spark, rows), DateRange(100, 106)
        )
        assert [row.forecast for row in forecast_df.collect()] == pytest.approx(
            [10] * 7, rel=0.02
        )


class TestRecommendations:
    @pytest.mark.parametrize("data_dir", ["typical", "odd", "empty"], indirect=True)
    def test_recommends_up_to_ten_unseen_items_per_store(self, spark, data_dir):
        query = """
            SELECT ss_store_sk, ss_item_sk, bool_or(ss_quantity > 0) FROM store_sales
            WHERE ss_store_sk IS NOT NULL AND ss_item_sk IS NOT NULL GROUP BY ALL"""
        seen_items = defaultdict(set)
        recommendations = defaultdict(list)
        catalog = set()
        for store, item, was_sold in run_sql(data_dir, query)[1]:
            seen_items[store].add(item)
            catalog |= {item} if was_sold else set()
        for store, *row in collect_sorted_rows(
            recommend_items_for_stores(spark, data_dir)
        ):
            recommendations[store].append(row)

        assert set(recommendations) <= set(seen_items)
        for store, items in seen_items.items():
            ranks, recommended_items, scores = list(zip(*recommendations[store]))[
                :3
            ] or [(), (), ()]
            assert ranks == tuple(range(1, min(10, len(catalog - items)) + 1))
            assert len(set(recommended_items) & (catalog - items)) == len(
                recommended_items
            )
            assert list(scores) == sorted(scores, reverse=True)

    def test_outperforms_popularity_baseline_on_holdout(self, spark):
        rng = random.Random(3)
        train_items = {}
        holdout_items = {}
        for store in range(90):
            assortment = rng.sample(range(store % 3 * 100, store % 3 * 100 + 40), 32)
            train_items[store], holdout_items[store] = assortment[8:], set(
                assortment[:8]
            )
        rows = [
            sale(store=store, item=item, quantity=1)
            for store in train_items
            for item in train_items[store]
        ]
        recommendations = recommend_items(
            create_sales_df(spark, rows), k=10, groups=6
        ).collect()
        hits = sum(
            row.ss_item_sk in holdout_items[row.ss_store_sk] for row in recommendations
        )

        popular_items = [
            item for item, _ in Counter(row["ss_item_sk"] for row in rows).most_common()
        ]
        baseline_hits = sum(
            len(
                holdout_items[store].intersection(
                    [item for item in popular_items if item not in items][:10]
                )
            )
            for store, items in train_items.items()
        )
        assert hits > 2 * baseline_hits

    def test_hit_rate_counts_recommendations_sold_in_holdout(self, spark, typical_dir):
        query = """
            SELECT ss_sold_date_sk >= 2451851, ss_store_sk, ss_item_sk, bool_or(ss_quantity > 0)
            FROM franchise_sales
            WHERE ss_sold_date_sk IS NOT NULL AND ss_store_sk IS NOT NULL AND ss_item_sk IS NOT NULL
            GROUP BY ALL"""
        seen_items = defaultdict(set)
        store_counts = Counter()
        holdout_sales = set()
        for is_holdout, store, item, was_sold in run_sql(typical_dir, query)[1]:
            if not is_holdout:
                seen_items[store].add(item)
                store_counts[item] += bool(was_sold)
            elif was_sold:
                holdout_sales.add((store, item))
        popular_items = sorted(
            +store_counts, key=lambda item: (-store_counts[item], item)
        )
        baseline_pairs = {
            (store, item)
            for store, items in seen_items.items()
            for item in [item for item in popular_items if item not in items][:10]
        }
        baseline_hits = len(baseline_pairs & holdout_sales)

        baseline_row, peer_group_row = collect_sorted_rows(
            recommendation_hit_rate(spark, typical_dir)
        )
        assert baseline_row == (
            1,
            len(baseline_pairs),
            baseline_hits,
            baseline_hits / len(baseline_pairs),
        )
        assert (
            peer_group_row[:2] == (6, len(baseline_pairs))
            and peer_group_row[2] >= 1.2 * baseline_hits
        )
