"""Command line.

    python -m eventlens list
    python -m eventlens <job> <data_dir> <out_dir> [--fail-on-malformed]
    python -m eventlens stream <job> <landing_dir> <out_dir> <checkpoint_dir> [--available-now]

A batch job reads ``<table>.parquet`` under ``data_dir`` and writes its tables under ``out_dir``;
``text_ingest`` reads text files in one folder per feed instead. ``--fail-on-malformed`` makes it and
``line_ingest`` fail on the first rejected line instead of quarantining it.
A streaming job reads files landing in ``landing_dir`` and runs until stopped, or with
``--available-now`` until the files present have been processed.
"""

from __future__ import annotations

import sys

from eventlens.jobs import JOBS


def _first_line(obj) -> str:
    return (obj.__doc__ or "").strip().splitlines()[0] if obj.__doc__ else ""


def main(argv: list[str]) -> int:
    from eventlens.streaming.jobs import STREAM_JOBS, run_to_end

    if argv[:1] == ["list"]:
        for name, job in JOBS.items():
            print(f"{name}: {_first_line(job)}")
        for name, job in STREAM_JOBS.items():
            print(f"stream {name}: {_first_line(job)}")
        return 0
    if argv[:1] == ["stream"] and len(argv) in (5, 6) and argv[1] in STREAM_JOBS:
        from pyspark.sql import SparkSession

        available_now = argv[5:] == ["--available-now"]
        spark = SparkSession.builder.appName(f"eventlens-stream-{argv[1]}").getOrCreate()
        query = STREAM_JOBS[argv[1]](spark, argv[2], argv[3], argv[4], available_now=available_now)
        if available_now:
            run_to_end(query, timeout_s=None)
        else:
            query.awaitTermination()
        return 0
    strict = argv[3:] == ["--fail-on-malformed"] and argv[0] in ("line_ingest", "text_ingest")
    if (len(argv) == 3 or strict) and argv[0] in JOBS:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"eventlens-{argv[0]}").getOrCreate()
        if strict:
            JOBS[argv[0]](spark, argv[1], argv[2], fail_on_malformed=True)
        else:
            JOBS[argv[0]](spark, argv[1], argv[2])
        return 0
    print(__doc__)
    return 2


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
