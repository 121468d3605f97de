"""The shared work folder: taken from the session, or private on a local run."""

from __future__ import annotations

import pytest

from craftmart import session


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        if key == "spark.checkpoint.dir":
            raise RuntimeError("core settings cannot change at run time")
        self.values[key] = value


class _Context:
    def __init__(self, master):
        self.master = master
        self.checkpoint_dir = None

    def getCheckpointDir(self):
        return self.checkpoint_dir

    def setCheckpointDir(self, path):
        self.checkpoint_dir = path


class _Session:
    def __init__(self, master, conf):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(master)


def test_cluster_setting_is_used():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ck/"})
    assert session.shared_root(s) == "hdfs:///shared/ck"
    assert s.sparkContext.checkpoint_dir == "hdfs:///shared/ck/checkpoints"


def test_local_session_gets_a_private_folder_once():
    s = _Session("local[4]", {})
    first = session.shared_root(s)
    assert first and session.shared_root(s) == first
    assert s.sparkContext.checkpoint_dir.startswith(first)


def test_cluster_without_setting_fails():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_root(_Session("spark://host:7077", {}))
