"""Work-folder rules: the session's checkpoint directory first, the warehouse only when it is unset."""

from __future__ import annotations

from types import SimpleNamespace

from reelstats.session import run_dir, work_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, current=None):
        self.current = current
        self.set_to = None

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, path):
        self.set_to = path
        self.current = path


def _session(conf, current=None):
    return SimpleNamespace(conf=_Conf(conf), sparkContext=_Context(current))


def test_configured_checkpoint_dir_wins():
    s = _session({"spark.checkpoint.dir": "hdfs://shared/ck/", "spark.sql.warehouse.dir": "hdfs://shared/wh"})
    assert work_root(s) == "hdfs://shared/ck"
    assert s.sparkContext.set_to is None


def test_context_checkpoint_dir_is_used_next():
    s = _session({"spark.sql.warehouse.dir": "hdfs://shared/wh"}, current="hdfs://shared/ck/abc")
    assert work_root(s) == "hdfs://shared/ck/abc"


def test_warehouse_fallback_sets_the_checkpoint_dir():
    s = _session({"spark.sql.warehouse.dir": "file:/data/wh"})
    root = work_root(s)
    assert root == "file:/data/wh/reelstats-work" and s.sparkContext.set_to == root


def test_run_dirs_are_fresh():
    s = _session({"spark.checkpoint.dir": "/shared/ck"})
    a, b = run_dir(s, "job"), run_dir(s, "job")
    assert a != b and a.startswith("/shared/ck/job/") and b.startswith("/shared/ck/job/")
