"""Tests for the CLI and configuration file parsing."""

import re
from pathlib import Path

import pytest

from landfall.cli import JOBS, get_cli_job_log, main
from landfall.config import load_config, parse_config
from landfall.sources.layouts import ALL_SOURCES
from tests.support import assert_same_rows, report, write_sources

PROJECT_ROOT = Path(__file__).parents[1]


def test_all_jobs_appear_in_list_command_and_readme(capsys):
    main(["list"])
    assert set(re.findall(r"^  (\w+)\(", capsys.readouterr().out, re.MULTILINE)) == set(
        JOBS
    )
    assert set(JOBS) <= set(
        re.findall(r"`(\w+)`", (PROJECT_ROOT / "README.md").read_text())
    )


def test_builds_and_queries_star_schema_from_config(
    spark, tmp_path, output_dir, capsys
):
    write_sources(tmp_path, raw_arrivals=[report(1), report(2), report(3, i94cit=999)])
    (tmp_path / "countries.csv").write_text('Code|Country\n101|"SUDIA, REPUBLIC OF"\n')
    config_path = tmp_path / "landfall.toml"
    config_path.write_text(f"""
        source_dir = "{tmp_path}"
        output_dir = "{output_dir}"
        [sources.country_codes]
        path = "{tmp_path}/countries.csv"
        format = "csv"
        options = {{ sep = "|" }}
    """)
    main(["run", "build_star_schema", "--config", str(config_path)])
    query = """SELECT country, count(*) FROM immigrations
                  JOIN countries ON country_code = country_of_citizenship GROUP BY country"""
    main(["sql", query, "--config", str(config_path)])
    assert "|SUDIA, REPUBLIC OF|2 " in capsys.readouterr().out


def test_job_parameters_are_typed_and_codes_remain_strings(spark, tmp_path):
    citizenships = [(1, 101), (2, 101), (3, 102)]
    reports = [
        report(n, i94port=p, i94cit=c) for p in ("042", "42") for n, c in citizenships
    ]
    sources = write_sources(
        tmp_path, raw_arrivals=reports, country_codes=[(101, "A"), (102, "B")]
    )
    result_path = str(tmp_path / "result")
    job_args = ["top_citizenships_by_port", "port_code=042", "top=1"]
    main(["run", *job_args, "--sources", sources, "--save", result_path])
    assert_same_rows(
        spark.read.parquet(result_path), [("042", 2016, 4, 101, "A", 2, 1)]
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("run port_league_table", "name the sources"),
        ("run port_league_table top=3 --sources here", "no parameter top"),
        ("run busiest_flights top=many --sources here", "cannot read the value of top"),
        ("sql anything", "name the folder of the built star"),
    ],
)
def test_invalid_arguments_are_reported_before_spark_starts(
    capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        main(arguments.split())
    assert complaint in capsys.readouterr().err


def test_job_log_records_run_status(spark, empty_sources, output_dir):
    main(
        ["run", "port_league_table", "--sources", empty_sources, "--output", output_dir]
    )
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "audit_star_keys",
                "--sources",
                empty_sources,
                "--output",
                output_dir,
            ]
        )
    log_df = get_cli_job_log(spark, output_dir).read()
    assert_same_rows(
        log_df.selectExpr(
            "run_no", "job", "status", "seconds > 0", "error LIKE '%not been built'"
        ),
        [
            (1, "port_league_table", "succeeded", True, None),
            (2, "audit_star_keys", "failed", True, True),
        ],
    )


def test_rejects_publishing_to_in_memory_catalog(spark, empty_sources, capsys):
    with pytest.raises(SystemExit):
        main(["run", "publish_star_to_database", "--sources", empty_sources])
    assert "nobody could read that database" in capsys.readouterr().err


def test_example_config_defines_all_sources():
    config = load_config(PROJECT_ROOT / "landfall.example.toml")
    assert set(config.sources) == {layout.name for layout in ALL_SOURCES}
    assert config.sources["airport_codes"].options == {"multiLine": "true"}


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ({"output": "here"}, "unknown setting: output"),
        ({"sources": {"ports": {"path": "here"}}}, "unknown source: ports"),
        ({"sources": {"port_codes": {"format": "csv"}}}, "has no path"),
        ({"spark": {"spark": {"master": "local"}}}, "in quotes"),
    ],
)
def test_parse_config_rejects_invalid_settings(settings, complaint):
    with pytest.raises(ValueError, match=complaint):
        parse_config(settings)
