"""Where jobs put their tables when the session names no checkpoint folder."""

from __future__ import annotations

import pytest

from encore.session import checkpoint_root


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    """A stand-in for a SparkContext with no checkpoint folder set."""

    def __init__(self, master):
        self.master, self.dir = master, None

    def getCheckpointDir(self):
        return self.dir

    def getConf(self):
        return _Conf()

    def setCheckpointDir(self, d):
        self.dir = d + "/app"


class _Session:
    def __init__(self, master):
        self.sparkContext, self.conf = _Context(master), _Conf()


def test_local_session_gets_its_own_folder():
    root = checkpoint_root(_Session("local[4]"))
    assert "encore-checkpoints-" in root and root.endswith("/app")


def test_cluster_session_must_name_a_shared_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(_Session("yarn"))


def test_configured_folder_is_used(spark):
    assert checkpoint_root(spark) == spark.sparkContext.getCheckpointDir().rstrip("/")
