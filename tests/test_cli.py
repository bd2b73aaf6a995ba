import pytest

from ventasol import __main__ as cli


def test_cli_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    out = capsys.readouterr().out
    for job in ("plant_profitability", "prepare_model_input", "lifetime_risk", "compare_versions"):
        assert job in out


def test_cli_runs_a_job_to_parquet(spark, small_dir, tmp_path):
    target = str(tmp_path / "summary")
    assert cli.main(["price_summary", small_dir, "--output", target]) == 0
    assert spark.read.parquet(target).count() > 0


def test_cli_rejects_unknown_job():
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", "/nowhere"])
