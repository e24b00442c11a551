"""Tests that approximate distinct counts from persisted sketches are close to exact counts."""

from collections import defaultdict

from landfall.insights import approx_distinct_arrivals
from tests.support import month, report, write_sources


def test_sketches_merged_across_runs_approximate_distinct_counts(
    spark, tmp_path, output_dir
):
    ports = ["HOT", "HOT", "HOT", "hot", "", None]
    january = [report(n * 2**20, month(1), i94port=ports[n % 6]) for n in range(30_000)]
    february = [row | {"file_month": month(2)} for row in january[::2] * 2]
    february += [report(None, month(2)), report(-1, month(2), i94port="ONE")]
    for run_name, reports in [
        ("first", january),
        ("second", february),
        ("again", february),
    ]:
        sources = write_sources(tmp_path / run_name, raw_arrivals=reports)
        estimates_df = approx_distinct_arrivals(spark, sources, output_dir)

    ids_by_group = defaultdict(list)
    for row in january + february:
        cicid = row["cicid"]
        port = row["i94port"]
        file_month = row["file_month"]
        if cicid is not None and port is not None:
            ids_by_group["port_file", port, file_month].append(cicid)
            ids_by_group["port", port, None].append(cicid)
            ids_by_group["file", None, file_month].append(cicid)
            ids_by_group["total", None, None].append(cicid)
    for *group_key, reports, estimate in estimates_df.collect():
        group_ids = ids_by_group.pop(tuple(group_key))
        assert reports == len(group_ids)
        assert abs(estimate - len(set(group_ids))) <= 0.05 * len(set(group_ids))
    assert not ids_by_group


def test_empty_input_produces_no_total_row(spark, empty_sources):
    assert approx_distinct_arrivals(spark, empty_sources).isEmpty()
