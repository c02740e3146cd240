"""Tests for the end-to-end workflow and the CLI."""

from pathlib import Path

import pytest

from stockloom import cli
from stockloom.jobs import JOBS
from tests.support import (
    rows_of,
    make_sale,
    write_tables,
)


def test_cli_runs_whatif_scenario_for_single_product(spark, tmp_path, capsys):
    products = [
        {"product_id": product_id, "cost_price": 60, "selling_price": 100}
        for product_id in ("P1", "P2")
    ]
    data_dir = write_tables(
        tmp_path,
        dim_product=products,
        fact_sales_raw=[make_sale(n, quantity=n) for n in (8, 10, 12)],
    )
    cli.main(
        [
            "whatif",
            "P1",
            "--data",
            data_dir,
            "--discount",
            "0",
            "--demand-growth",
            "0.5",
        ]
    )
    stdout = capsys.readouterr().out
    assert "monthly_profit  | 18000.0" in stdout
    assert "P2" not in stdout
    with pytest.raises(SystemExit, match="discount must be from"):
        cli.main(["whatif", "P1", "--data", data_dir, "--discount", "0.9"])
    with pytest.raises(SystemExit, match="no product"):
        cli.main(["whatif", "P3", "--data", data_dir])


def test_cli_and_readme_list_all_jobs(capsys):
    cli.main(["list"])
    stdout = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name for name in JOBS if f"  {name} " not in stdout or f"`{name}`" not in readme
    ] == []


def test_cli_rejects_unknown_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "no_such_job", "--data", "anywhere"])
    assert "there is no job" in capsys.readouterr().err
