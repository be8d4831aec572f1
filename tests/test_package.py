"""The package imports on its own: no module needs a Spark session at import
time or anything outside the package."""

from __future__ import annotations

import os
import pkgutil
import subprocess
import sys

import zonelake


def test_every_module_imports_alone():
    names = [m.name for m in pkgutil.walk_packages(zonelake.__path__, "zonelake.")]
    assert "zonelake.plans.refined" in names and "zonelake.streaming.streams" in names
    code = ("import importlib, sys\n"
            f"for n in {names!r}:\n"
            "    importlib.import_module(n)\n"
            "bad = [m for m in sys.modules if m.startswith('_checks') or m == '__spark_entry__']\n"
            "assert not bad, bad\n"
            "assert 'pyspark.sql.session' in sys.modules\n")
    root = os.path.dirname(os.path.dirname(os.path.abspath(zonelake.__file__)))
    env = dict(os.environ, PYTHONPATH=root)
    done = subprocess.run([sys.executable, "-c", code], cwd=root, env=env, capture_output=True, text=True,
                          timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]


def test_lake_root_follows_the_setting(spark):
    from zonelake.session import LAKE_ROOT_CONF, lake_path, lake_root, source_tag, work_dir

    assert lake_root(spark).startswith(work_dir(spark))
    spark.conf.set(LAKE_ROOT_CONF, "/tmp/made-up-lake/")
    try:
        assert lake_root(spark) == "/tmp/made-up-lake"
        assert lake_path(spark, "/refined/x/") == "/tmp/made-up-lake/refined/x"
    finally:
        spark.conf.unset(LAKE_ROOT_CONF)
    assert source_tag("/data/tables/") == source_tag("/data/tables") != source_tag("/data/other")
