"""Tests for the CLI, from input CSV files to reports, using synthetic data."""

import pytest

from railclock.cli import main
from railclock.jobs.resume import get_load_status
from railclock.plans.catalog import discover_plans
from tests.rows import values

LOOKUPS = {
    "stations_raw": "Lyon-Essai;LYE;A;45.7, 4.8;69001;87000002",
    "departments": "69,Essai,Sud",
    "places": "1,Ici,45.0,4.0,south",
    "label_maps": "area,south,Sud",
    "weather_obs": "1,Site,2024-03-15,45.7,4.9,200,50,60,40,0,999.9,9,000000",
}


@pytest.fixture
def run(spark, tmp_path):
    def run_command(line):
        return main(line.format(root=tmp_path).split())

    return run_command


def test_missing_input_file_exits_with_error_and_writes_nothing(run, tmp_path, capsys):
    assert (
        run(
            "ingest-trips --input {root} --clean {root}/clean --services ter --years 2020"
        )
        == 1
    )
    assert "ter_annuel_2020.csv" in capsys.readouterr().err
    assert not (tmp_path / "clean").exists()


@pytest.mark.parametrize(
    "line",
    [
        "stream-events trips --inbox {root}/absent --output {root}/live",
        "stream-scores --inbox {root} --output {root}/live --model {root}/absent",
        "run worst_routes --data {root}/absent",
    ],
)
def test_error_message_names_missing_directory(run, capsys, line):
    assert run(line) == 1
    assert "absent" in capsys.readouterr().err


def test_list_prints_every_plan_with_its_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_plans())
    assert all(line.endswith((".", "?")) for line in lines)
