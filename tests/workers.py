"""Run test modules in parallel processes, since one test's jobs use only about two cores."""

from __future__ import annotations

import multiprocessing
from itertools import groupby
from multiprocessing.connection import wait

import pytest
from _pytest.runner import runtestprotocol


def run_in_workers(session: pytest.Session, n_workers: int) -> bool | None:
    """Run tests in worker processes and forward reports; return None if one process is enough."""
    modules = [
        list(items) for _, items in groupby(session.items, lambda item: item.path)
    ]
    if (
        min(n_workers, len(modules)) < 2
        or session.testsfailed
        or session.config.option.collectonly
    ):
        return None
    modules.sort(key=len, reverse=True)
    context = multiprocessing.get_context("fork")
    config = session.config
    hook = session.config.hook
    module_locks = [context.Lock() for _ in modules]

    def run_worker(pipe) -> None:
        for items, lock in zip(modules, module_locks):
            for item, next_item in (
                zip(items, [*items[1:], session]) if lock.acquire(False) else ()
            ):
                for report in runtestprotocol(item, log=False, nextitem=next_item):
                    pipe.send(
                        hook.pytest_report_to_serializable(config=config, report=report)
                    )

    workers = {}
    for _ in range(min(n_workers, len(modules))):
        receiver, sender = context.Pipe(duplex=False)
        workers[receiver] = context.Process(
            target=run_worker, args=[sender], daemon=True
        )
        workers[receiver].start()
        sender.close()

    while workers and not session.shouldfail:
        for pipe in wait(list(workers)):
            try:
                report = hook.pytest_report_from_serializable(
                    config=config, data=pipe.recv()
                )
                hook.pytest_runtest_logreport(report=report)
            except EOFError:
                workers[pipe].join()
                if workers.pop(pipe).exitcode:
                    raise session.Failed("a test worker died") from None
    return True
