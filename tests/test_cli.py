"""The command-line runner lists every job and writes a job's result."""

import os
import tempfile

from pulsegauge.__main__ import JOBS, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert [line.split(":")[0] for line in lines] == sorted(JOBS)


def test_run_writes_the_result(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="pulsegauge-cli-", dir="/tmp"), "summary")
    assert main(["run", "engagement_summary", os.path.join(data_root, "sf0.001"), "--output", out]) == 0
    assert {r["metric"] for r in spark.read.parquet(out).collect()} == {"likes", "comments"}
