"""Fetches that hang, die or fail, in made-up fetchers, cost their own row and nothing else."""

from __future__ import annotations

import gc
import os
import signal
import subprocess
import tempfile
import time

from litlake.operators.deadline import DeadlineFetchers
from litlake.operators.enrich import enrich_batches


def _alive(pid: int) -> bool:
    try:
        os.kill(pid, 0)
    except ProcessLookupError:
        return False
    with open(f"/proc/{pid}/stat") as stat:
        return stat.read().rpartition(")")[2].split()[0] != "Z"


def _make_fetcher(folder: str):
    def fetch(row: dict):
        kind = row["kind"]
        if kind in ("hang", "stubborn"):
            if kind == "stubborn":  # ignores polite signals and leaves a process of its own
                signal.signal(signal.SIGTERM, signal.SIG_IGN)
                open(f"{folder}/{subprocess.Popen(['sleep', '600']).pid}", "w").close()
            open(f"{folder}/{os.getpid()}", "w").close()
            while True:
                time.sleep(600)
        if kind == "die":
            os._exit(3)
        if kind == "fail":
            raise ValueError("made up")
        return {"url": row["doi"], "note": None}

    return fetch


def test_hung_fetches_end_at_their_deadline_and_leave_others_alone(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    kinds = ["hang", "stubborn", "die", "fail"]
    rows = [(f"10.1/{i}", kinds[i % 16] if i % 16 < 4 else "ok") for i in range(160)]
    works = spark.createDataFrame(rows, "doi string, kind string")
    start = time.monotonic()
    got = {r.doi: (r.result, r.error) for r in enrich_batches(works, "doi", lambda: _make_fetcher(folder), partitions=2, concurrency=8, deadline=2.0).collect()}
    assert time.monotonic() - start < 60
    assert got.keys() == {r[0] for r in rows}
    starts = {"hang": "Timeout", "stubborn": "Timeout", "die": "FetchEnded", "fail": "ValueError: made up"}
    for doi, kind in rows:
        result, error = got[doi]
        assert (result == {"url": doi, "note": None} and error is None) if kind == "ok" else (result is None and error.startswith(starts[kind]))
    assert len(os.listdir(folder)) == 30 and not any(_alive(int(pid)) for pid in os.listdir(folder))


def test_time_counts_from_the_start_of_each_fetch():
    def make_client():
        time.sleep(0.4)
        return lambda row: (time.sleep(0.4), ({"n": row["n"]}, None))[1]

    with DeadlineFetchers(make_client, 2, 0.7) as fetchers:
        for _ in range(2):
            assert fetchers.fetch([{"n": i} for i in range(6)]) == [({"n": i}, None) for i in range(6)]
        assert fetchers.fetch([]) == []


def test_clients_that_cannot_be_made_end_the_batch_with_errors():
    def make_client():
        raise OSError("made up")

    with DeadlineFetchers(make_client, 3, 5.0) as fetchers:
        assert [error.partition(":")[0] for _, error in fetchers.fetch([{}] * 5)] == ["FetchEnded"] * 5


def _own_memory(row: dict):
    gc.collect()
    with open("/proc/self/smaps_rollup") as lines:
        return {"kb": sum(int(line.split()[1]) for line in lines if line.startswith("Private_Dirty"))}, None


def test_a_fetcher_does_not_copy_what_its_parent_holds():
    held = [{"number": [i]} for i in range(400_000)]
    with DeadlineFetchers(lambda: _own_memory, 1, 30) as fetchers:
        (answer, error), = fetchers.fetch([{}])
    assert error is None and answer["kb"] < 40_000 and len(held) == 400_000
