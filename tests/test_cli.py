"""The command-line runner finds every job and writes a job's result."""

from __future__ import annotations

from brandpulse.__main__ import main


def test_runs_a_job_with_options(spark, data_root, tmp_path, capsys):
    out = str(tmp_path / "result")
    main(["threshold_sensitivity", f"{data_root}/sf0.01", out, "--option", "tangible_grid=2.0,3.0"])
    assert "wrote" in capsys.readouterr().out
    grid = {r.tangible_threshold for r in spark.read.parquet(out).collect()}
    assert grid == {2.0, 3.0}
