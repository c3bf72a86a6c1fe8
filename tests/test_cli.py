import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_lists_jobs():
    env = dict(os.environ, PYTHONPATH=ROOT)
    out = subprocess.run([sys.executable, "-m", "newsrank", "list"], capture_output=True, text=True, env=env, timeout=120)
    assert out.returncode == 0
    names = out.stdout.split()
    assert "top_names_daily" in names and "name_pagerank" in names and "load_into" not in names


def test_runs_a_job(data_dir, scratch):
    import pyarrow.parquet as pq

    env = dict(os.environ, PYTHONPATH=ROOT)
    out = os.path.join(scratch, "top")
    cmd = [
        sys.executable, "-m", "newsrank", "top_names_daily", os.path.join(data_dir, "sf0.001"),
        "--out", out, "--k", "3", "--checkpoint-dir", os.path.join(scratch, "ck"),
    ]
    done = subprocess.run(cmd, capture_output=True, text=True, env=env, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    table = pq.read_table(out)
    assert table.column_names == ["day", "name", "count", "rank"]
    assert max(table.column("rank").to_pylist()) <= 3
