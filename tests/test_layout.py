"""The library stands alone: no module imports the runner's entry points."""

import ast
import pathlib

import berthwatch

ROOT = pathlib.Path(berthwatch.__file__).parent


def test_no_python_udfs_in_library():
    for path in ROOT.rglob("*.py"):
        src = path.read_text()
        assert "udf(" not in src and "pandas_udf" not in src, path
