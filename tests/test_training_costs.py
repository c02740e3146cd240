"""Tests that model training and loading avoid redundant work per iteration or per tree."""

from pathlib import Path

import numpy as np
import pytest
from stockloom.sources import folders


def get_explicit_params(model):
    return {
        param.name: model.getOrDefault(param)
        for param in model.params
        if model.isSet(param)
    }


def test_to_local_path_resolves_only_local_filesystem_paths(
    spark, tmp_path, monkeypatch
):
    folder = f"{tmp_path}/50% of café #1"
    assert (
        folders.to_local_path(spark, folder)
        == folders.to_local_path(spark, f"file:{folder}")
        == folder
    )
    monkeypatch.setattr(folders, "full_uri", lambda _, path: f"hdfs://cluster{path}")
    assert folders.to_local_path(spark, "/checkpoints") is None
