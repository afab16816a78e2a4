"""Test the CLI, from fetching data to querying the published tables."""

import json
from pathlib import Path

import pytest

from pricetrail.cli import main
from pricetrail.queries.catalog import QUERIES
from pricetrail.schemas import PENDING
from tests.awkward_tables import write_parquet
from tests.builders import make_catalogue, make_raw_rows
from tests.compare import collect_rows


@pytest.fixture
def command(spark, tmp_path):
    """Provide a function that runs a CLI command on the test warehouse and returns its exit code."""
    return lambda name, *args: main(
        [name, f"--warehouse={tmp_path}/warehouse", *map(str, args)]
    )


def test_two_days_from_fetch_to_price_changes(spark, tmp_path, command):
    source = tmp_path / "catalogue.json"
    for day, price in {"2026-10-01": 4, "2026-10-02": 3}.items():
        source.write_text(json.dumps({"data": make_catalogue(0, price)}))
        assert command("fetch", "--day", day, source.as_uri()) == 0

    assert command("extract", "--day=2026-10-01") == 0
    assert command("load", "--day=2026-10-01", "--clock=2026-10-01T14:00") == 0
    assert command("freshness", "--clock=2026-10-04T14:00") == 0
    assert command("run", "--day=2026-10-02") == 0
    assert command("build", "--full", "--replay-from=2026-10-01") == 0
    assert command("audit") == 0
    assert command("restate") == 0

    query = "SELECT change_type, input_price_change_pct, count(*) FROM price_changes"
    assert command("sql", f"{query} GROUP BY ALL", "--output", tmp_path / "answer") == 0
    assert collect_rows(spark.read.parquet(str(tmp_path / "answer"))) == [
        ("price_cut", -25, 50)
    ]


@pytest.mark.parametrize("name", ["extract", "load", "freshness", "run"])
def test_job_with_missing_input_exits_nonzero(command, name):
    assert command(name) == 1


def test_failed_fetch_exits_nonzero(command, monkeypatch):
    monkeypatch.setattr(
        "pricetrail.cli.HttpGet", lambda headers: lambda url: (404, None)
    )
    assert command("fetch", "https://catalogue.invalid/0") == 1


def test_batch_rejection_reason_is_printed(tmp_path, command, capsys):
    write_parquet(
        tmp_path / "pending.parquet",
        PENDING,
        [(1, *make_raw_rows({1: {"a": 1}})[0])] * 2,
    )
    assert command("batches", tmp_path / "pending.parquet") == 1
    assert "|duplicate_ids|0" in capsys.readouterr().out


def test_builtin_query_prints_results(spark, sample, capsys):
    assert main(["query", "pricing_mix", "--data", str(sample)]) == 0
    assert "|paid" in capsys.readouterr().out


@pytest.mark.parametrize(
    "job, table, column",
    [
        ("models", "model_snapshots", "days_listed"),
        ("lookups", "price_lookups", "total_cost"),
    ],
)
def test_streaming_job_processes_backlog_and_prints_table(
    spark, awkward, tmp_path, capsys, job, table, column
):
    path_args = [f"--landing={awkward}/{table}.parquet", f"--path={tmp_path}"]
    history_args = [f"--history={awkward}"] if job == "lookups" else []
    assert main(["stream", job, *path_args, *history_args, "--rows=3"]) == 0
    output = capsys.readouterr().out
    assert column in output and "only showing top 3 rows" in output


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in guide] == []


def test_every_query_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)
