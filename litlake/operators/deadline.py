"""Concurrent fetches that are ended when they miss their deadline.

A Python thread cannot be stopped from outside, and a fetch that never returns would hold its task
for ever. So each fetcher lives in a process of its own, which is killed, with all that it has
started, once a fetch is overdue; another takes its place. Processes are used for many fetches.
"""

from __future__ import annotations

import gc
import os
import signal
import threading
import time
from collections.abc import Callable, Sequence
from multiprocessing import get_context
from multiprocessing.connection import Connection, wait

Answer = tuple[dict | None, str | None]


def _end_with(parent: int) -> None:
    while os.getppid() == parent:
        time.sleep(1)
    os.killpg(0, signal.SIGKILL)


def _serve(parent: int, line: Connection, make_client: Callable[[], Callable[[dict], Answer]]) -> None:
    # What the parent holds is shared until it is written to, and a garbage collection writes to all of it.
    gc.freeze()
    os.setsid()
    threading.Thread(target=_end_with, args=(parent,), daemon=True).start()
    client = make_client()
    line.send(None)  # ready
    while True:
        line.send(client(line.recv()))


class _Client:
    """One process, the number of the row that it works on, and the time at which it must be done."""

    def __init__(self, make_client: Callable, deadline: float):
        self.line, theirs = get_context("fork").Pipe()
        self.process = get_context("fork").Process(target=_serve, args=(os.getpid(), theirs, make_client), daemon=True)
        self.process.start()
        theirs.close()
        self.deadline, self.ready, self.row = deadline, False, None
        self.due = time.monotonic() + deadline

    def give(self, number: int, row: dict) -> None:
        self.row = number
        self.due = time.monotonic() + self.deadline
        self.line.send(row)

    def end(self) -> None:
        for kill, target in ((os.killpg, self.process.pid), (os.kill, self.process.pid)):
            try:
                kill(target, signal.SIGKILL)
            except ProcessLookupError:
                pass
        self.process.join()
        self.line.close()


class DeadlineFetchers:
    """At most ``concurrency`` fetchers in processes of their own.

    ``make_client`` returns a callable that takes a row and returns (result, error). The time for
    a fetch is counted from its own start, not from the start of its process. A fetch that is
    overdue, or whose process dies, gives an error for its row and leaves all others alone.
    """

    def __init__(self, make_client: Callable[[], Callable[[dict], Answer]], concurrency: int, deadline: float):
        self.make_client, self.concurrency, self.deadline = make_client, max(1, concurrency), deadline
        self.clients: list[_Client] = []

    def __enter__(self) -> "DeadlineFetchers":
        return self

    def __exit__(self, *_: object) -> None:
        while self.clients:
            self.clients.pop().end()

    def fetch(self, rows: Sequence[dict]) -> list[Answer]:
        """The answers for ``rows``, in their order."""
        answers: list[Answer | None] = [None] * len(rows)
        waiting, left = list(range(len(rows)))[::-1], len(rows)
        for client in self.clients:
            if client.ready and waiting:
                client.give(waiting[-1], rows[waiting.pop()])
        while left:
            while len(self.clients) < min(self.concurrency, left):
                self.clients.append(_Client(self.make_client, self.deadline))
            working = [c for c in self.clients if not c.ready or c.row is not None]
            heard = wait([c.line for c in working], max(0.0, min(c.due for c in working) - time.monotonic()))
            for client in working:
                error = None
                if client.line in heard:
                    try:
                        answer = client.line.recv()
                    except (EOFError, OSError):
                        error = "FetchEnded: the process of the fetch ended without an answer"
                elif time.monotonic() >= client.due:
                    error = f"Timeout: no answer within {self.deadline:g} seconds"
                else:
                    continue
                if error:
                    self.clients.remove(client)
                    client.end()
                    # A client that never got ready holds no row; its failure is that of the next one.
                    number = client.row if client.row is not None else waiting.pop() if waiting else None
                    answer = (None, error)
                else:
                    number, client.row, client.ready = client.row, None, True
                if number is not None:
                    answers[number] = answer
                    left -= 1
                if not error and waiting:
                    client.give(waiting[-1], rows[waiting.pop()])
        return answers
