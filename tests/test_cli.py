import pytest

from tallyshire import cli
from tallyshire.jobs import JOBS
from tests.support.compare import assert_rows
from tests.support.tables import write_panel, write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_, **__: spark)


def test_list_prints_every_job_with_summary(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)


def test_describe_prints_job_options(capsys):
    cli.main(["describe", "map_layer"])
    assert "year = 2018" in capsys.readouterr().out


def test_run_prints_result_and_writes_to_output_directory(tmp_path, capsys):
    data_dir = write_tables(tmp_path / "data", monthly_tax=[("Orla", 2018, 1, 12.5)])
    cli.main(["run", "monthly_tax_clean", data_dir, "--output", str(tmp_path)])
    assert "2018-01-01" in capsys.readouterr().out
    assert (tmp_path / "quarantine" / "monthly_tax").is_dir()


def test_run_passes_options_and_does_not_overwrite_existing_data(spark, tmp_path):
    rows = [{"county": "A", "year": year, "rec_sales": year} for year in (2016, 2017)]
    command = ["run", "forest_holdout_predictions", write_panel(tmp_path, rows)]
    command += ["--set", "holdout_year=2016", "--set", 'settings={"trees": 3}']
    command += ["--save", f"{tmp_path}/result"]
    cli.main(command)
    assert_rows(spark.read.parquet(f"{tmp_path}/result"), [("A", 2016, 2016, 2017.0)])
    with pytest.raises(Exception, match="already exists"):
        cli.main(command)


@pytest.mark.parametrize("option", ["colour=red", "year=soon", "year"])
def test_invalid_option_is_rejected_before_job_runs(option):
    with pytest.raises(SystemExit):
        cli.main(["run", "map_layer", "nowhere", "--set", option])
