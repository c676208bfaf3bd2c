"""The command line entry point."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*args):
    env = {**os.environ, "PYTHONPATH": ROOT}
    return subprocess.run([sys.executable, "-m", "tillroll", *args], capture_output=True, text=True, env=env,
                          cwd=ROOT, timeout=600)


@pytest.mark.parametrize("job", ["run_data_tests", "run_batch_elt"])
def test_failing_data_tests_exit_with_status_one(sf0001, job):
    result = run(job, sf0001, "--master", "local[2]")
    assert result.returncode == 1 and "data tests failed" in result.stderr
    assert "row_count" in result.stdout or "failing_rows" in result.stdout


def test_writes_result(sf0001, tmp_path):
    out = str(tmp_path / "kpi")
    result = run("kpi_overview", sf0001, "--master", "local[2]", "--out", out)
    assert result.returncode == 0 and any(f.endswith(".parquet") for f in os.listdir(out))
