"""Fault injection for shuffle output loss.

A local session cannot lose an executor, so these helpers simulate it by doing what Spark does on executor loss:
unregistering the executor's shuffle output from the map output tracker.
"""

import random
import threading
from contextlib import contextmanager

import pytest

from tests.support.events import EventLog

MAX_ATTEMPTS = 20


@contextmanager
def losing_shuffle_output(spark):
    """Repeatedly unregister all shuffle output, with exponential backoff so that queries can eventually finish."""
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output():
        delay = 0.1
        while not stop_event.wait(delay := delay * random.uniform(1, 1.5)):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    injector_thread = threading.Thread(target=drop_shuffle_output)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()


def check_with_shuffle_loss(spark, check):
    """Run ``check`` under simulated shuffle output loss, retrying until at least one task hits a fetch failure."""
    event_log = EventLog(spark)
    for _ in range(MAX_ATTEMPTS):
        with losing_shuffle_output(spark):
            check()
        if event_log.failed_fetches():
            return
    pytest.fail("No task ever missed the lost output.")
