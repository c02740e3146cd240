"""Test scratch tables, package distribution to executors, and the CLI."""

import os
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

import stockloom
from stockloom.llm.__main__ import main
from stockloom.llm.runtime import store, stored_for_now
from tests.llm.support import make_documents_df
from tests.support import rows_of


def test_concurrent_store_calls_leave_session_config_unchanged(spark):
    original_conf = spark.conf.getAll
    with ThreadPoolExecutor(4) as pool:
        assert [
            df.count() for df in pool.map(store, map(spark.range, range(8)))
        ] == list(range(8))
    assert spark.conf.getAll == original_conf


def test_temporary_table_is_deleted_but_stored_copy_remains(spark):
    with stored_for_now(spark.range(3)) as temp_df:
        temp_files = temp_df.inputFiles()
        stored_df = store(temp_df)
    assert temp_files and not any(
        Path(urlparse(file).path).exists() for file in temp_files
    )
    assert rows_of(stored_df) == [(0,), (1,), (2,)]


def test_cli_writes_job_files_and_result(spark, tmp_path):
    make_documents_df(spark, [(1, "a b")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["token_files", "--data", str(tmp_path), "--output", str(tmp_path / "out")])
    assert rows_of(
        spark.read.parquet(str(tmp_path / "out/results/token_files.parquet")),
        "n_tokens",
    ) == [(3,)]
    assert len(list((tmp_path / "out" / "tokens").iterdir())) == 1


def test_executors_can_import_package_when_not_installed(tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(stockloom.__file__).parents[1])!r})
from pyspark.sql import SparkSession
from stockloom.llm.languages import fit_languages
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
assert fit_languages(spark.sql("SELECT 'word' AS text, 'xx' AS lang")).languages == ("xx",)
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=env, check=True, timeout=300
    )
