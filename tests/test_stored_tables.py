"""Intermediate tables last as long as the application that made them."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

JOB = """
import sys
from pathlib import Path
from pyspark.sql import SparkSession
from shelfwise.config import stored

spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", sys.argv[1]).getOrCreate())
rows = stored(spark.range(100))
assert rows.count() == 100
print(len([p for p in Path(sys.argv[1]).rglob("part-*") if p.is_file()]))
spark.stop()
"""


def test_intermediate_tables_go_with_the_application(tmp_path):
    kept = tmp_path / "shelfwise_tables" / "of_another_job.txt"
    kept.parent.mkdir()
    kept.write_text("made by someone else")
    done = subprocess.run([sys.executable, "-c", JOB, str(tmp_path)], cwd=Path(__file__).resolve().parents[1],
                          capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr
    assert int(done.stdout.split()[-1]) > 0
    assert [p for p in tmp_path.rglob("*") if p.is_file()] == [kept]
