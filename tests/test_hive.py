"""Integration test for table jobs on Hive text and ORC tables, using an embedded metastore."""

import os
import subprocess
import sys
from pathlib import Path


def test_jobs_on_hive_tables(tmp_path):
    python_path = os.pathsep.join(
        [str(Path(__file__).parents[1]), *map(os.path.abspath, sys.path)]
    )
    result = subprocess.run(
        [sys.executable, "-m", "tests.hive_scenario"],
        cwd=tmp_path,
        env={**os.environ, "PYTHONPATH": python_path},
        capture_output=True,
        text=True,
        timeout=600,
        check=False,
    )
    assert result.returncode == 0, result.stderr[-3000:]
