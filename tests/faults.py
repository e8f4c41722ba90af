"""Fault injection for simulating Spark cluster failures."""

import threading
from contextlib import contextmanager


@contextmanager
def losing_shuffle_output(spark, every_seconds=0.4):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    finished = threading.Event()

    def remove_shuffle_output():
        # Spark allows four attempts per stage, so three failures cannot exhaust the retries.
        for _ in range(3):
            finished.wait(every_seconds)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=remove_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        finished.set()
        thread.join()
