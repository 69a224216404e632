"""Text files of feeds become typed tables, with every line once and in its place."""

import time

import pytest

from eventlens import sinks
from eventlens.jobs import ingested_lines, text_ingest
from eventlens.streaming import jobs as J

# Made-up sensor lines, some of them damaged; a lone \r ends no line.
DAYS = {
    "2026-03-02": b"a,1,10\r\nb\r,2,20\nbad\n\n,,\nc,3,3\r\r\n",
    "2026-03-03": b"".join(b"%s,%d,%d\n" % (b"x" * (i % 90), i, i) for i in range(3000)),
    "2026-03-04": b"last,4,40",
}
FIRST = [("a,1,10", 1, None), ("b\r,2,20", 2, None), ("bad", None, "too_few_fields"), ("", None, "too_few_fields"),
         (",,", None, "too_few_fields"), ("c,3,3\r", None, "bad_number")]


def write(folder, days):
    folder.mkdir(parents=True, exist_ok=True)
    for day in days:
        (folder / f"{day}.txt").write_bytes(DAYS[day])
        time.sleep(0.02)  # files are taken in the order of their modification times


def check(rows):
    rows = sorted(rows, key=lambda r: r.seq)
    assert [r.seq for r in rows] == list(range(3007))
    assert [(r.line, r.event_time, r.reason) for r in rows[:6]] == FIRST
    assert [(str(r.file_day), r.line_no, r.event_time) for r in rows[6:-1]] == [("2026-03-03", i + 1, i) for i in range(3000)]
    assert (str(rows[-1].file_day), rows[-1].line_no, rows[-1].line) == ("2026-03-04", 1, "last,4,40")


def test_lines_of_files_read_in_many_parts_keep_their_places(spark, tmp_path):
    write(tmp_path / "in" / "sensors", DAYS)
    write(tmp_path / "in" / "unknown", ["2026-03-04"])
    sizes = {"spark.sql.files.maxPartitionBytes": "5000", "spark.sql.files.openCostInBytes": "1"}
    old = {key: spark.conf.get(key) for key in sizes}
    try:
        for key, value in sizes.items():
            spark.conf.set(key, value)
        text_ingest(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    assert spark.read.parquet(str(tmp_path / "out" / "file_parts")).where("file_start > 0").count() > 10
    rows = ingested_lines(spark, str(tmp_path / "out"))
    check(rows.where("source = 'sensors'").collect())
    assert [(r.seq, r.line_no, r.reason) for r in rows.where("source = 'unknown'").collect()] == [(0, 1, "unknown_source")]


@pytest.mark.parametrize("failing", ["lines", "file_parts", "sensors", "line_rejects"])
def test_stream_stopped_while_it_writes_finds_every_line_once(spark, tmp_path, monkeypatch, failing):
    landing, out = tmp_path / "in", str(tmp_path / "out")

    def run():
        J.run_to_end(J.start_text_ingest(spark, str(landing), out, str(tmp_path / "checkpoint")))

    write(landing / "sensors", ["2026-03-02"])
    run()
    write(landing / "sensors", ["2026-03-03"])
    written = sinks.write_batch_once

    def fails(df, path):
        if f"/{failing}/" in path:
            df.limit(1).write.parquet(path.replace("batch_id=", "_attempt-"))
            raise OSError("the job is stopped here")
        written(df, path)

    monkeypatch.setattr(sinks, "write_batch_once", fails)
    with pytest.raises(Exception, match="stopped here"):
        run()
    monkeypatch.setattr(sinks, "write_batch_once", written)
    write(landing / "ad_clicks", ["2026-03-04"])
    write(landing / "sensors", ["2026-03-04"])
    run()
    rows = ingested_lines(spark, out)
    check(rows.where("source = 'sensors'").collect())
    assert [r.reason for r in rows.where("source = 'ad_clicks'").collect()] == ["too_few_fields"]
