"""Limit the driver JVM's memory footprint during long-running cluster jobs.

A full run plans a hundred wide queries and a thousand stages. Little of that memory stays live, but the JVM retains
its peak heap size, and the C allocator retains memory freed by the JIT compiler. Together they can exceed the container
limit. The relevant JVM startup options are controlled by whoever creates the session, so jobs release memory
periodically instead.
"""

from __future__ import annotations

import gc
import logging
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark import SparkContext
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

RELEASE_MEMORY_CONF_KEY = "spark.riskloom.returnMemory"
POLL_INTERVAL_SECONDS = 0.5
# Slow tasks, such as GC on a large heap, are throttled to at most this fraction of wall-clock time.
MAX_TIME_FRACTION = 0.05


@contextmanager
def returning_memory() -> Iterator[None]:
    """Release unused driver memory to the OS every few seconds. Nested or concurrent uses share one schedule.

    Disabled by default in local mode, where tasks would immediately need the released heap again.
    """
    spark = SparkSession.active()
    on_cluster = spark.sparkContext.master.partition("[")[0] != "local"
    if spark.conf.get(RELEASE_MEMORY_CONF_KEY, str(on_cluster)).lower() != "true":
        yield
        return
    stop_event = threading.Event()
    cleanup_thread = threading.Thread(
        target=_do_chores,
        args=(spark.sparkContext, stop_event),
        name=__name__,
        daemon=True,
    )
    cleanup_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        cleanup_thread.join()


def shrink_heap(sc: SparkContext) -> None:
    """Run garbage collection and shrink the JVM heap to its minimum free ratio.

    Python GC runs first because unreachable DataFrames still hold references to JVM query plans.
    """
    gc.collect()
    java_lang = sc._jvm.java.lang
    bean_class = java_lang.Class.forName("com.sun.management.HotSpotDiagnosticMXBean")
    bean = java_lang.management.ManagementFactory.getPlatformMXBean(bean_class)
    min_ratio, max_ratio = (
        bean.getVMOption(name).getValue()
        for name in ("MinHeapFreeRatio", "MaxHeapFreeRatio")
    )
    bean.setVMOption("MaxHeapFreeRatio", min_ratio)
    try:
        java_lang.System.gc()
    finally:
        bean.setVMOption("MaxHeapFreeRatio", max_ratio)


def trim_native_memory(sc: SparkContext) -> str:
    """Run the equivalent of `jcmd System.trim_native_heap` and return its output."""
    java_lang = sc._jvm.java.lang
    new_array = sc._gateway.new_array
    arguments = new_array(java_lang.Object, 4)
    arguments[0] = sc._jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    # Py4J cannot resolve this method on the concrete class, so look it up on the public interface.
    methods = java_lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    return invoke_method.invoke(
        java_lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
    )


@dataclass
class _PeriodicTask:
    work: Callable[[SparkContext], object]
    every_seconds: float
    due: float = 0.0

    def do_if_due(self, sc: SparkContext) -> None:
        start_time = time.monotonic()
        if start_time < self.due:
            return
        try:
            self.work(sc)
        except (Py4JError, PySparkException) as error:
            log.debug("This JVM does not support %s: %s", self.work.__name__, error)
        self.due = start_time + max(
            self.every_seconds, (time.monotonic() - start_time) / MAX_TIME_FRACTION
        )


_chores = [_PeriodicTask(shrink_heap, 10), _PeriodicTask(trim_native_memory, 2)]
_periodic_tasks_lock = threading.Lock()


def _do_chores(sc: SparkContext, stop_event: threading.Event) -> None:
    while not stop_event.wait(POLL_INTERVAL_SECONDS):
        with _periodic_tasks_lock:
            for task in _chores:
                task.do_if_due(sc)
