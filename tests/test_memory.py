"""Long-running jobs release memory periodically and limit how many wide jobs are planned concurrently."""

import threading
import time

import pytest
from py4j.protocol import Py4JError

from riskloom import memory
from riskloom.runtime import session_settings
from riskloom.sources.tables import Table


class Stopped(Exception):
    pass


def count_helper_threads():
    return sum(thread.name == memory.__name__ for thread in threading.enumerate())


@pytest.fixture
def switched_on(spark):
    with session_settings(spark, {memory.RELEASE_MEMORY_CONF_KEY: "true"}):
        yield


@pytest.fixture
def watch(switched_on, monkeypatch):
    """Provide a runner that stubs the given steps and aborts the job when it reaches them.

    The runner returns the peak step concurrency and whether the memory release thread was active in every step.
    """

    def run(job, *steps):
        running, observations = [], []

        def stub_step(*_, **__):
            running.append(None)
            observations.append((len(running), count_helper_threads() > 0))
            time.sleep(1)
            running.pop()
            raise Stopped

        for target, name in steps:
            monkeypatch.setattr(target, name, stub_step)
        with pytest.raises(Stopped):
            job()
        assert not count_helper_threads()
        concurrency, release_active = zip(*observations)
        return max(concurrency), all(release_active)

    return run


def test_shrink_heap_releases_unused_memory(spark):
    java = spark.sparkContext._jvm.java
    large_list = java.util.ArrayList(200_000_000)
    heap_size_before = java.lang.Runtime.getRuntime().totalMemory()
    large_list.trimToSize()
    memory.shrink_heap(spark.sparkContext)
    assert java.lang.Runtime.getRuntime().totalMemory() < heap_size_before - 200_000_000
    assert memory.trim_native_memory(spark.sparkContext)


def test_memory_release_is_disabled_in_local_session(spark):
    with memory.returning_memory():
        assert not count_helper_threads()


def test_periodic_tasks_continue_after_unsupported_jvm_command(
    switched_on, monkeypatch
):
    def fail_task(_):
        raise Py4JError("No such command")

    done = threading.Semaphore(0)
    monkeypatch.setattr(
        memory,
        "_chores",
        [
            memory._PeriodicTask(fail_task, 0),
            memory._PeriodicTask(lambda _: done.release(), 0),
        ],
    )
    with memory.returning_memory():
        assert done.acquire(timeout=30) and done.acquire(timeout=30)
