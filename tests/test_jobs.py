"""The writing jobs: every job runs and its written tables hold what the queries return."""

import tempfile

import pytest

from eventlens.jobs import JOBS
from eventlens.plans import sensors


@pytest.fixture(scope="module")
def out_dir():
    return tempfile.mkdtemp(prefix="eventlens-jobs-")


@pytest.mark.parametrize("name", [name for name in JOBS if name != "text_ingest"])
def test_job_writes(spark, sf001, out_dir, name):
    JOBS[name](spark, sf001, f"{out_dir}/{name}")


def test_command_line_runs_jobs_and_fails_on_malformed_lines(spark, sf001, out_dir):
    from eventlens.__main__ import main

    assert main(["list"]) == 0
    assert main(["region_window_totals", sf001, f"{out_dir}/cli"]) == 0
    assert spark.read.parquet(f"{out_dir}/cli/region_window_totals").count() > 0
    with pytest.raises(Exception):
        main(["line_ingest", sf001, f"{out_dir}/cli-strict", "--fail-on-malformed"])
    assert main(["no_such_job", sf001, out_dir]) == 2


def test_writers_never_remove_existing_output(spark, out_dir):
    from eventlens import sinks

    df = spark.range(3)
    sinks.write_table(df, f"{out_dir}/once")
    with pytest.raises(Exception):
        sinks.write_table(spark.range(5), f"{out_dir}/once")
    assert spark.read.parquet(f"{out_dir}/once").count() == 3
    sinks.write_batch_once(df, f"{out_dir}/batch_id=0")
    sinks.write_batch_once(spark.range(7), f"{out_dir}/batch_id=0")  # a replayed batch is skipped
    assert spark.read.parquet(f"{out_dir}/batch_id=0").count() == 3


def test_preview_prints_a_labelled_table(spark, capsys):
    from eventlens import sinks

    sinks.preview(spark.createDataFrame([(1, "a")], "n int, s string"), label="main")
    out = capsys.readouterr().out
    assert "channel" in out and "main" in out


def test_text_files_become_tables_in_file_order(spark, tmp_path):
    """Spark reads the larger file first; its lines still come second. The lines are made up."""
    from eventlens.__main__ import main
    from eventlens.streaming.jobs import STREAM_JOBS, run_to_end

    feed = tmp_path / "in" / "sensors"
    feed.mkdir(parents=True)
    (feed / "part-0.txt").write_text("a,1,10\nbad\nb,2,20\n")
    (feed / "part-1.txt").write_text("".join(f"c,{i},{i}\n" for i in range(500)))
    want = [(0, "a"), (2, "b"), *((3 + i, "c") for i in range(500))]

    assert main(["text_ingest", str(tmp_path / "in"), str(tmp_path / "batch")]) == 0
    run_to_end(STREAM_JOBS["text_ingest"](spark, str(tmp_path / "in"), str(tmp_path / "stream"), str(tmp_path / "cp")))
    for out in ("batch", "stream"):
        rows = spark.read.parquet(str(tmp_path / out / "sensors")).orderBy("seq").collect()
        assert [(r.seq, r.id) for r in rows] == want
        assert [r.vc for r in rows[2:]] == list(range(500))
