"""Staged tables and the disk they take."""

from __future__ import annotations

import glob
import os
import time

from tintlab.session import stage


def test_staging_drops_its_shuffle_files(spark):
    dirs = list(spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString())

    def files():
        return {f for d in dirs for f in glob.glob(f"{d}/**/shuffle_*.data", recursive=True)}

    before = files()
    assert stage(spark.range(100_000).selectExpr("id * 3 AS k").groupBy("k").count()).count() == 100_000
    left, until = {"not looked yet"}, time.time() + 10
    while left and time.time() < until:
        time.sleep(0.2)
        # The count above has a shuffle of its own, of one number a task.
        left = {f for f in files() - before if os.path.exists(f) and os.path.getsize(f) > 1000}
    assert not left
