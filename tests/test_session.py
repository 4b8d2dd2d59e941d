"""Settings held for a block, and what materialising a table leaves on disk."""

from __future__ import annotations

import tempfile
import time

from seasoncast.session import cut_lineage, setting
from seasoncast.sources.store import materialize


def test_materialising_leaves_no_shuffle_files(spark):
    files = lambda: {f for f in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}
    before = files()
    kept = cut_lineage(spark.range(1000).selectExpr("id % 10 AS k").groupBy("k").count())
    until = time.time() + 10
    while files() - before and time.time() < until:
        time.sleep(0.2)
    assert not files() - before and kept.count() == 10


def test_seasons_are_built_with_divided_code(spark):
    name, seen = "spark.sql.codegen.hugeMethodLimit", []
    before = spark.conf.get(name)

    def build():
        seen.append(spark.conf.get(name))
        return spark.range(3)

    assert materialize(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t", 2023, build)[0].count() == 3
    assert seen == ["8000"] and spark.conf.get(name) == before


def test_overlapping_settings_return_to_the_first_value(spark):
    name = "seasoncast.test.value"
    first, second = setting(spark, name, "a"), setting(spark, name, "a")
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(name) == "a"
    second.__exit__(None, None, None)
    assert spark.conf.get(name, None) is None
