"""Tests for distributions, profiles, metrics and splits against NumPy and hand-computed results."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest

from foresift.operators import metrics, profiling, splits
from foresift.operators.distributions import Distribution
from foresift.operators.scaling import min_max_scale
from foresift.plans.quality.profiles import lead_event_profile_approx
from tests import built
from tests.support import assert_same_rows, to_pandas, run_sql, sample_folder

VALUES = {
    "spread": np.random.default_rng(3).lognormal(size=301).round(2).tolist(),
    "mostly_one_value": [5.0] * 200 + [1.0, 9.5],
    "single": [0.1],
    "flat": [0.1] * 7,
    None: [2.0, 4.0],
}


@pytest.fixture
def distribution(table):
    rows = [(key, value) for key, values in VALUES.items() for value in [*values, None]]
    return Distribution.of(
        table([*rows, ("empty", None)], "key string, x double"), "x", ["key"]
    )


def test_box_stats_match_numpy(distribution, either_strategy):
    actual = {row.key: list(row)[1:] for row in distribution.box_stats().collect()}
    assert actual.keys() == VALUES.keys()
    for key, values in VALUES.items():
        q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
        inliers = [
            value
            for value in values
            if q1 - 1.5 * (q3 - q1) <= value <= q3 + 1.5 * (q3 - q1)
        ]
        outlier_count = len(values) - len(inliers)
        assert actual[key] == pytest.approx(
            [len(values), q1, median, q3, min(inliers), max(inliers), outlier_count]
        )


def test_histogram_groups_share_bin_edges(distribution):
    actual = to_pandas(
        distribution.histogram(10).where("key = 'mostly_one_value'")
    ).sort_values("bin_no")
    edges = np.histogram_bin_edges(np.concatenate(list(VALUES.values())), 10)
    assert (
        actual.value_count.tolist()
        == np.histogram(VALUES["mostly_one_value"], edges)[0].tolist()
    )
    assert actual.bin_low.tolist() == pytest.approx(edges[:-1])


def test_histogram_of_constant_values_has_unit_range(table):
    bins_df = Distribution.of(table([(3.0,), (3.0,)], "x double"), "x").histogram(2)
    assert sorted(map(tuple, bins_df.collect())) == [(1, 2.5, 3.0, 0), (2, 3.0, 3.5, 2)]


def test_density_requires_two_distinct_values(distribution):
    actual = to_pandas(distribution.density(5))
    assert set(actual.key) == {"spread", "mostly_one_value", None}
    values = np.array(VALUES["spread"])
    curve = actual[actual.key == "spread"]
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(
        -(((curve.grid_value.to_numpy()[:, None] - values) / bandwidth) ** 2) / 2
    )
    assert curve.density.tolist() == pytest.approx(
        kernels.mean(1) / (bandwidth * np.sqrt(2 * np.pi))
    )


def test_profile_counts_duplicate_null_rows_and_handles_special_column_names(table):
    df = table(
        [("a", 1), ("a", 1), ("", None), (None, None), (None, None)],
        "`имя товара` string, `n.1` int",
    )
    assert sorted(map(tuple, profiling.profile(df).collect())) == [
        ("n.1", "int", 5, 3, 1, 5, 2),
        ("имя товара", "string", 5, 2, 2, 5, 2),
    ]


def test_describe_includes_all_null_columns(table):
    df = table([(1, None), (2, None), (6, None)], "a int, b double")
    actual = {
        row.column_name: list(row)[1:]
        for row in profiling.describe(df, ["a", "b"]).collect()
    }
    assert actual == {
        "a": pytest.approx([3, 3, 7**0.5, 1, 1.5, 2, 4, 6]),
        "b": [0] + [None] * 7,
    }


def test_correlations_are_pairwise_and_null_for_constants(table):
    rows = [
        (1, -2, 7, 3, 1),
        (2, -4, 7, 1, 2),
        (3, -6, 7, None, 3),
        (5, None, 7, 4, 5),
        (8, -16, 7, 2, 8),
    ]
    correlations_df = profiling.correlations(
        table(rows, "a int, b int, c int, d int, e int"), list("abcde")
    )
    expected = pd.DataFrame(rows, columns=list("abcde")).corr()
    for row in to_pandas(correlations_df).itertuples():
        assert row.correlation == pytest.approx(
            expected.loc[row.column_a, row.column_b], nan_ok=True
        )
    assert profiling.find_redundant_columns(correlations_df) == ["b", "e"]


def test_min_max_scale_is_null_for_a_constant_group(table, either_strategy):
    df = table(
        [("a", 1), ("a", 3), ("a", 5), ("a", None), ("b", 2)], "key string, x int"
    )
    assert {
        row.x: row.y for row in min_max_scale(df, {"y": "x"}, ["key"]).collect()
    } == {
        1: 0,
        3: 0.5,
        5: 1,
        None: None,
        2: None,
    }


def test_average_precision_and_roc_auc_match_known_values(table):
    rows_by_day = {
        "ordered": [(1, 0.9), (0, 0.8), (1, 0.7), (0, 0.6), (1, None), (None, 0.5)],
        "tied": [(1, 0.5), (0, 0.5), (0, 0.5), (1, 0.5)],
        "no_success": [(0, 0.1), (0, 0.2)],
    }
    df = table(
        ((day, *row) for day, rows in rows_by_day.items() for row in rows),
        "day string, label int, score double",
    )
    metric_rows = metrics.ranking_metrics(df, "label", "score", ["day"]).collect()
    actual = {row.day: (row.average_precision, row.roc_auc) for row in metric_rows}
    assert actual == {
        "ordered": pytest.approx((5 / 6, 0.75)),
        "tied": (0.5, 0.5),
        "no_success": (0, None),
    }


def test_roc_auc_matches_pairwise_concordance(table, either_strategy):
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 2, 400)
    scores = (labels + rng.normal(size=400)).round(1)
    margins = scores[labels == 1, None] - scores[labels == 0]
    df = table(zip(labels.tolist(), scores.tolist()), "label int, score double")
    curve = to_pandas(metrics.threshold_curves(df, "label", "score"))
    assert len(curve) == len(set(scores))
    assert curve.roc_auc.tolist() == pytest.approx(
        [(margins > 0).mean() + (margins == 0).mean() / 2] * len(curve)
    )


def test_report_includes_classes_missing_from_labels_or_predictions(table):
    df = table(
        [("a", "a"), ("a", "c"), ("b", "a"), ("a", "a")], "actual string, guess string"
    )
    report = {
        row.class_name: list(row)[2:]
        for row in metrics.classification_report(df, "actual", "guess").collect()
    }
    assert report == {
        "a": pytest.approx([3, 2 / 3, 2 / 3, 2 / 3, 0.5]),
        "b": [1, 0, 0, 0, 0.5],
        "c": [0, 0, 0, 0, 0.5],
        "macro": pytest.approx([4, 2 / 9, 2 / 9, 2 / 9, 0.5]),
        "weighted": pytest.approx([4, 0.5, 0.5, 0.5, 0.5]),
    }
    matrix = to_pandas(metrics.confusion_matrix(df, "actual", "guess"))
    assert (
        len(matrix),
        matrix.row_count.sum(),
        matrix[matrix.actual == "c"].row_share.sum(),
    ) == (9, 4, 0)


def test_stratified_split_is_exact_and_independent_of_partitioning(
    spark, either_strategy
):
    df = spark.range(1_003).selectExpr(
        "id", "IF(id % 7 = 0, 'rare', IF(id = 1, 'single', 'common')) AS label"
    )
    split = to_pandas(splits.stratified_split(df, "id", "label", 0.2))
    assert_same_rows(
        splits.stratified_split(df.repartition(3), "id", "label", 0.2), split
    )
    for _, stratum in split.groupby("label"):
        assert (
            (stratum.subset == "test").sum()
            == round(len(stratum) / 5)
            == stratum.class_test_rows.max()
        )
        assert np.ptp([(stratum.fold == fold).sum() for fold in range(1, 6)]) <= 1
    assert 0.4 < (split[split.subset == "test"].id < 500).mean() < 0.6
    assert split.fold.isna().equals(split.subset == "test")


def test_periods_end_on_latest_date(table):
    dates_df = table([(date(2025, 9, 3),), (date(2025, 9, 24),)], "day date")
    assert splits.last_periods(dates_df, "day", 5, 2) == [
        splits.Period(date(2025, 9, 15), date(2025, 9, 19)),
        splits.Period(date(2025, 9, 20), date(2025, 9, 24)),
    ]


@pytest.fixture(params=["sample", "built"])
def event_folder(request, spark, tmp_path):
    if request.param == "sample":
        return sample_folder("sf0.01")
    built.make_leads_and_events(spark)[1].write.parquet(
        f"{tmp_path}/lead_events.parquet"
    )
    return str(tmp_path)


def test_approximate_event_profile_is_close_to_exact(spark, event_folder):
    expected = run_sql(
        "SELECT event_ts::DATE, event_type, count(*), count(DISTINCT lead_id), list(item_price_log)"
        " FROM lead_events GROUP BY ALL",
        event_folder,
    )
    profile_df = lead_event_profile_approx(spark, event_folder)
    actual = {(row.event_day, row.event_type): row for row in profile_df.collect()}
    assert len(actual) == len(expected)
    for day, event_type, event_count, lead_count, prices in expected.itertuples(
        index=False
    ):
        row, prices = actual[day, event_type], np.array(
            [price for price in prices if price is not None]
        )
        assert row.event_count == event_count
        assert abs(row.distinct_leads - lead_count) <= max(2, 0.05 * lead_count)
        for quantile, estimate in zip(
            (0.25, 0.5, 0.75), (row.price_q1, row.price_median, row.price_q3)
        ):
            if len(prices):
                assert (
                    (prices < estimate).mean() - 0.01
                    <= quantile
                    <= (prices <= estimate).mean() + 0.01
                )
            else:
                assert estimate is None
