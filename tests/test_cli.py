"""End-to-end CLI tests for the daily workflow."""

import json
from pathlib import Path

import pytest
from trackpulse.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_command(command):
        main(command.split())
        return capsys.readouterr().out

    return run_command


def test_daily_run_and_exports(run, messy_dir, tmp_path):
    input_args = f"--landing {messy_dir} --stored {messy_dir}"
    counts = json.loads(
        run(f"daily {input_args} --output {tmp_path} --run-time 2024-07-14T23:00-05:00")
    )
    models_dir = f"{tmp_path}/models"

    records = [
        json.loads(line)
        for line in run(f"records --models {models_dir} --limit 2").splitlines()
    ]
    assert [record["analysis_date"] for record in records] == ["2024-07-15"] * 2

    extract_counts = json.loads(
        run(f"dashboard --models {models_dir} --output {tmp_path}/charts")
    )
    assert extract_counts["duration_vs_engagement"] == counts["models"]["tracks_silver"]

    export = json.loads(
        run(f"csv spotify_tracks --input {tmp_path}/raw --output {tmp_path}/exports")
    )
    assert export["rows"] == counts["raw"]["spotify_tracks"]
    assert list(Path(export["folder"].removeprefix("file:")).glob("*.csv"))

    assert "2024-07-15 04:00" in run(
        f"preview youtube_clean_bronze --input {models_dir}"
    )
    assert "spotify_tracks" in run(
        f"audit --raw {tmp_path}/raw --output {tmp_path}/audit"
    )


def test_publish_requires_database_config(run, messy_dir, monkeypatch):
    monkeypatch.delenv("PGHOST", raising=False)
    with pytest.raises(ValueError, match="PGHOST"):
        run(f"publish --raw {messy_dir}")
