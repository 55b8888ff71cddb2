"""End-to-end CLI tests, from argument parsing to output files."""

from __future__ import annotations

from dataclasses import replace
from fractions import Fraction

import pytest

from foresift.cli import JOBS, main
from foresift.plans.pharmacy.matching import ProductMatching
from foresift.plans.settings import describe_settings, parse_settings
from foresift.sources.files import write_csv
from foresift.sources.tables import LEADS, PHARMACY_OFFERS, STORE_PRICE_SHEETS
from tests.support import assert_same_rows, to_pandas, sample_folder


def test_jobs_command_lists_all_jobs_and_outputs(capsys):
    assert main(["jobs"]) == 0
    listing = capsys.readouterr().out
    for name, job in JOBS.items():
        assert f"{name}: " in listing
        assert job.output_names() and all(
            f"    {output}: " in listing for output in job.output_names()
        )


def test_runs_listed_query_by_name(spark, capsys, tmp_path):
    main(["queries"])
    assert "leakage_audit: Count the events" in capsys.readouterr().out
    main(["query", "leakage_audit", sample_folder("sf0.001"), f"{tmp_path}/audit"])
    assert spark.read.parquet(f"{tmp_path}/audit").first().future_events > 0


def test_settings_are_cast_to_type_of_default():
    settings = parse_settings(ProductMatching, ["threshold=0.9", "gram_length=2"])
    assert settings == {"threshold": Fraction(9, 10), "gram_length": 2}
    with pytest.raises(ValueError, match="Unknown settings"):
        parse_settings(ProductMatching, ["offers=x"])


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_all_listed_defaults_parse_from_strings(job):
    defaults = describe_settings(job)
    settings = parse_settings(
        job, [f"{name}={default}" for name, default in defaults.items()]
    )
    assert settings.keys() == {name.split(".")[0] for name in defaults}


def test_job_reads_csv_and_writes_all_outputs(spark, tmp_path):
    for source in (PHARMACY_OFFERS, STORE_PRICE_SHEETS):
        write_csv(
            source.load(spark, sample_folder("sf0.001")),
            f"{tmp_path}/data/{source.name}.csv",
        )
    assert main(["run", "price-comparison", f"{tmp_path}/data", f"{tmp_path}/out"]) == 0
    job = JOBS["price-comparison"]
    assert {path.name for path in (tmp_path / "out").iterdir()} == set(
        job.output_names()
    )
    spreads_df = spark.read.parquet(f"{tmp_path}/out/spreads")
    assert_same_rows(spreads_df, job.load(spark, sample_folder("sf0.001")).spreads)
    median_prices = to_pandas(
        spark.read.parquet(f"{tmp_path}/out/median_prices")
    ).set_index("product_key")
    assert median_prices.min(axis=1).to_dict() == dict(
        spreads_df.select("product_key", "min_price").collect()
    )


def test_outputs_respect_settings_and_are_not_overwritten(spark, tmp_path):
    options = ["--only", "company_totals", "--set", "budget=1e6"]
    command = ["run", "portfolio", sample_folder("sf0.001"), str(tmp_path), *options]
    main(command)
    assert (
        0
        < to_pandas(
            spark.read.parquet(f"{tmp_path}/company_totals")
        ).total_investment.max()
        <= 1e6
    )
    with pytest.raises(FileExistsError, match="already exists"):
        main(command)
    with pytest.raises(FileExistsError, match="already exists"):
        main(["rank-leads", sample_folder("sf0.001"), str(tmp_path)])


def test_resume_writes_only_missing_outputs(spark, tmp_path):
    command = ["run", "maturity", sample_folder("sf0.001"), str(tmp_path)]
    main([*command, "--only", "rating_check"])
    original_files = set((tmp_path / "rating_check").iterdir())
    with pytest.raises(FileExistsError):
        main(command)
    assert [path.name for path in tmp_path.iterdir()] == ["rating_check"]
    main([*command, "--resume"])
    assert {path.name for path in tmp_path.iterdir()} == set(
        JOBS["maturity"].output_names()
    )
    assert set((tmp_path / "rating_check").iterdir()) == original_files


def test_exit_code_reflects_score_file_validity(spark, tmp_path):
    data_dir = sample_folder("sf0.001")
    for score, exit_code in ((0.5, 0), (1.5, 1)):
        scores_df = (
            LEADS.load(spark, data_dir)
            .where("target IS NULL")
            .selectExpr("lead_id", f"{score} AS score")
        )
        write_csv(scores_df, f"{tmp_path}/{exit_code}")
        assert main(["check-scores", data_dir, f"{tmp_path}/{exit_code}"]) == exit_code
