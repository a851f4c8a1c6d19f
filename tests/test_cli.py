"""The command line runs a dataset end to end in its own Spark application."""

from __future__ import annotations

import os
import subprocess
import sys

from conftest import data_dir


def test_show_prints_a_dataset():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    result = subprocess.run(
        [sys.executable, "-m", "storepulse", "show", "top_selling_products",
         "--data-dir", data_dir("sf0.001"), "--rows", "3"],
        cwd=root, capture_output=True, text=True, timeout=600,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    assert "total_units_sold" in result.stdout
