"""The command-line runner writes a job's result as Parquet."""

import os
import subprocess
import sys

import duckdb


def test_cli_writes_a_job_result(sf001, scratch):
    out = os.path.join(scratch, "quarters")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-m", "rankfolio", "adjusted.period_returns", sf001, out,
                    "--param", "frequency=quarterly", "--master", "local[2]",
                    "--checkpoint-dir", os.path.join(scratch, "ck")],
                   cwd=root, check=True, capture_output=True, timeout=600)
    n = duckdb.sql(f"SELECT count(*) FROM read_parquet('{out}/*.parquet')").fetchall()[0][0]
    assert n > 0
