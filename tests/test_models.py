"""Tests that models beat their baselines on held-out synthetic data without data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import mean, median

import numpy as np
import pytest

from landfall import models
from landfall.frames import create_local_df
from landfall.functions.codes import VISA_TYPES
from landfall.models.additive import fit_linear
from landfall.models.forecast import forecast_arrivals
from landfall.models.seasons import refine_clusters
from tests.odd_rows import make_edge_case_tables
from tests.support import assert_same_rows, figures, month, report, write_sources

CUT_OFF = date(2016, 11, 30)


def make_visitor_reports() -> list[dict]:
    """Generate reports where visa type depends on citizenship and stay length on visa type."""
    rng = random.Random(11)
    rows = []
    for cicid in range(1000, 4000):
        citizenship = rng.randrange(101, 110)
        visa = citizenship % 3 + 1 if rng.random() < 0.8 else rng.randrange(1, 4)
        row = report(
            cicid, i94cit=citizenship, i94visa=visa, biryear=rng.randrange(1940, 2000)
        )
        rows.append(
            row | {"depdate": row["arrdate"] + int(rng.lognormvariate(1.5 * visa, 0.4))}
        )
    return rows


def write_with_edge_cases(source_dir, reports) -> str:
    return write_sources(
        source_dir, raw_arrivals=[*reports, *make_edge_case_tables()["raw_arrivals"]]
    )


def make_reports_with_test_labels(**labels) -> list[dict]:
    return [
        row | labels if row["cicid"] % 5 == 0 else row for row in make_visitor_reports()
    ]


def check_and_group_by_split(predictions_df, label_col: str) -> dict[str, list]:
    """Assert that each ID has exactly one row in the expected split, and group rows by split."""
    rows = predictions_df.collect()
    ids = {row["cicid"] for row in make_visitor_reports()} | {
        row[0] for row in make_edge_case_tables()["raw_arrivals"]
    }
    assert sorted(row.immigration_id for row in rows) == sorted(ids - {None})
    splits = defaultdict(list)
    for row in rows:
        labelled_split = "train" if row.immigration_id % 5 else "test"
        assert row.split == ("unlabelled" if row[label_col] is None else labelled_split)
        splits[row.split].append(row)
    return splits


def test_visa_type_model_beats_baseline_without_label_leakage(
    spark, tmp_path, output_dir
):
    predictions_df = models.predict_visa_type(
        spark, write_with_edge_cases(tmp_path, make_visitor_reports()), output_dir
    )
    splits = check_and_group_by_split(predictions_df, "visa_type")

    def get_probabilities(row):
        return {label: row[f"p_{label.lower()}"] for label in VISA_TYPES.values()}

    for row in sum(splits.values(), []):
        assert sum(get_probabilities(row).values()) == pytest.approx(1)
        assert get_probabilities(row)[row.predicted_type] == max(
            get_probabilities(row).values()
        )
    class_counts = Counter(row.visa_type for row in splits["train"])
    loss = mean(
        -math.log(get_probabilities(row)[row.visa_type]) for row in splits["test"]
    )
    baseline = mean(
        -math.log(class_counts[row.visa_type] / class_counts.total())
        for row in splits["test"]
    )
    assert loss < 0.9 * baseline
    expected = {"model_log_loss": loss, "baseline_log_loss": baseline}
    assert figures(spark, output_dir) == pytest.approx(expected)

    relabelled_sources = write_with_edge_cases(
        tmp_path / "relabelled", make_reports_with_test_labels(i94visa=1)
    )
    relabelled_df = models.predict_visa_type(spark, relabelled_sources)
    assert_same_rows(relabelled_df.drop("visa_type"), predictions_df.drop("visa_type"))


def test_stay_length_model_beats_baseline_without_label_leakage(
    spark, tmp_path, output_dir
):
    predictions_df = models.predict_stay_length(
        spark, write_with_edge_cases(tmp_path, make_visitor_reports()), output_dir
    )
    splits = check_and_group_by_split(predictions_df, "stay_days")
    assert all(0 <= row.predicted_days < math.inf for row in sum(splits.values(), []))

    def abs_log_error(row, predicted_days):
        return abs(math.log1p(predicted_days) - math.log1p(row.stay_days))

    median_stay = median(row.stay_days for row in splits["train"])
    error = mean(abs_log_error(row, row.predicted_days) for row in splits["test"])
    baseline = mean(abs_log_error(row, median_stay) for row in splits["test"])
    assert error < 0.9 * baseline
    expected = {"model_log_error": error, "baseline_log_error": baseline}
    assert figures(spark, output_dir) == pytest.approx(expected)

    relabelled_sources = write_with_edge_cases(
        tmp_path / "relabelled", make_reports_with_test_labels(depdate=30000)
    )
    relabelled_df = models.predict_stay_length(spark, relabelled_sources)
    assert_same_rows(relabelled_df.drop("stay_days"), predictions_df.drop("stay_days"))


@pytest.mark.parametrize("job", [models.predict_visa_type, models.predict_stay_length])
def test_predicts_without_labelled_rows(spark, tmp_path, job):
    sources = write_sources(
        tmp_path, raw_arrivals=[{"cicid": 1, "file_month": month(1)}]
    )
    (row,) = job(spark, sources).collect()
    assert row.split == "unlabelled" and math.isfinite(row[-1])


def test_linear_model_fits_each_category_and_uses_intercept_for_unseen(spark):
    rows = [(101, 1.0, 10_000), (1101, 5.0, 10_000), (2**40, 9.0, 10_000)]
    train_df = create_local_df(
        spark, {"code": "bigint", "label": "double", "weight": "bigint"}, rows
    )
    model = fit_linear(train_df, ["code"])

    test_df = create_local_df(
        spark, {"code": "bigint"}, [(101,), (1101,), (2**40,), (2101,)]
    )
    expected = {101: 1, 1101: 5, 2**40: 9, 2101: model.intercepts[0]}
    assert dict(model.with_scores(test_df, ["score"]).collect()) == pytest.approx(
        expected, abs=0.02
    )


def test_forecast_uses_full_history_without_clipping_outliers(spark):
    def run_forecast(oldest_day_arrivals: int) -> list[float]:
        history = [("AAA", CUT_OFF - timedelta(n), 10) for n in range(700)]
        history.append(("AAA", CUT_OFF - timedelta(700), oldest_day_arrivals))
        schema = {"port_code": "string", "arrival_date": "date", "arrivals": "bigint"}
        forecast_df = forecast_arrivals(
            create_local_df(spark, schema, history), CUT_OFF
        ).sort("arrival_date")
        return [row.forecast for row in forecast_df.collect()]

    assert run_forecast(10) == pytest.approx([10] * 28, rel=0.01)
    # The oldest day falls on the same weekday as the seventh forecast day.
    assert 11 < run_forecast(500)[6] < run_forecast(1000)[6]


def test_forecast_beats_baseline_and_ignores_data_after_cutoff(
    spark, tmp_path, output_dir
):
    rng = random.Random(12)
    counts = Counter()
    for port, base_rate in {"BIG": 12, "MID": 4, "LOW": 0.3}.items():
        for day in (CUT_OFF + timedelta(offset) for offset in range(-420, 29)):
            rate = (
                base_rate
                * (2 if day.weekday() > 4 else 1)
                * (1.5 if day.month == 12 else 1)
            )
            counts[port, day] = rng.binomialvariate(100, rate / 100)
    counts["NEW", CUT_OFF + timedelta(1)] = counts["OLD", date(1900, 1, 1)] = 1
    reports = [
        report(n, day, i94port=port) for n, (port, day) in enumerate(counts.elements())
    ]
    edge_cases = [
        report(None, CUT_OFF),
        report(1, i94port=None),
        report(2, arrdate=math.nan),
        reports[-9],
    ]
    sources = write_sources(tmp_path, raw_arrivals=reports + edge_cases)

    forecast_df = models.forecast_port_arrivals(spark, sources, output_dir)
    horizon = [CUT_OFF + timedelta(offset) for offset in range(1, 29)]
    actuals = [
        (p, day, counts[p, day])
        for p in ("BIG", "MID", "LOW", "OLD")
        for day in horizon
    ]
    assert_same_rows(forecast_df.drop("forecast"), actuals)

    def get_last_week_mean(port):
        return mean(counts[port, CUT_OFF - timedelta(lag)] for lag in range(7))

    rows = forecast_df.collect()
    assert all(0 <= row.forecast < math.inf for row in rows)
    error = mean((row.forecast - row.actual) ** 2 for row in rows)
    baseline = mean(
        (get_last_week_mean(row.port_code) - row.actual) ** 2 for row in rows
    )
    assert error < baseline
    expected = {"forecast_squared_error": error, "baseline_squared_error": baseline}
    assert figures(spark, output_dir) == pytest.approx(expected)

    history = [row for row in reports if row["file_month"] <= CUT_OFF]
    history_only_df = models.forecast_port_arrivals(
        spark, write_sources(tmp_path / "a", raw_arrivals=history)
    )
    assert_same_rows(history_only_df.drop("actual"), forecast_df.drop("actual"))


def test_ports_with_same_peak_season_share_cluster(spark, tmp_path):
    rng = random.Random(13)
    peak_by_port = {f"{peak}-{i}": peak for peak in (1, 4, 7, 10) for i in range(6)}
    visits = [
        (port, month_num)
        for port, peak in peak_by_port.items()
        for month_num in [peak] * 20 + rng.choices(range(1, 13), k=4)
    ]
    reports = [
        report(n, month(month_num), i94port=port)
        for n, (port, month_num) in enumerate(visits)
    ]
    low_volume = [
        report(n, i94port="FEW", i94mon=4 if n < 23 else 13) for n in range(30)
    ]
    edge_cases = [
        report(None, i94port="1-0"),
        report(0, i94port="1-0", i94mon=math.nan),
        *reports[:9],
    ]
    sources = write_sources(tmp_path, raw_arrivals=reports + low_volume + edge_cases)

    rows = models.cluster_ports_by_season(spark, sources).collect()
    assert sorted(row.port_code for row in rows) == sorted(peak_by_port)
    for row in rows:
        assert row.profile == [
            visits.count((row.port_code, n)) / 24 for n in range(1, 13)
        ]
    peak_cluster_pairs = {(peak_by_port[row.port_code], row.cluster) for row in rows}
    assert sorted(cluster for _, cluster in peak_cluster_pairs) == [0, 1, 2, 3]


def test_empty_cluster_is_reseeded_at_farthest_profile(spark):
    rows = [([x, 0.0],) for x in (0.0, 1.0, 10.0, 11.0, 30.0)]
    profiles_df = create_local_df(spark, {"profile": "array<double>"}, rows)
    clustered_df = refine_clusters(
        profiles_df, np.array([[0.0, 0.0], [-50.0, 0.0], [0.0, 0.0]])
    ).sort("profile")
    assert [row.cluster for row in clustered_df.collect()] == [0, 0, 2, 2, 1]


def test_identical_profiles_share_cluster_even_if_other_clusters_are_empty(
    spark, tmp_path
):
    reports = [report(cicid, i94port=port) for port in "ABCDE" for cicid in range(24)]
    clustered_df = models.cluster_ports_by_season(
        spark, write_sources(tmp_path, raw_arrivals=reports)
    )
    assert_same_rows(
        clustered_df.select("port_code", "cluster"), [(port, 0) for port in "ABCDE"]
    )


@pytest.mark.parametrize(
    "job",
    [
        models.cluster_ports_by_season,
        models.forecast_port_arrivals,
        models.predict_stay_length,
        models.predict_visa_type,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_sources, job):
    assert job(spark, empty_sources).isEmpty()
