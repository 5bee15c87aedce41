"""Where jobs write: the shared folder from spark.checkpoint.dir, never a local folder on a cluster."""

from __future__ import annotations

import pytest

from crashlake.session import CLUSTER_CONF, workspace_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, conf, checkpoint=None):
        self.master = master
        self._conf = _Conf(conf)
        self._checkpoint = checkpoint

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self._checkpoint

    def setCheckpointDir(self, path):
        self._checkpoint = path


class _Session:
    """A stand-in for a session on a cluster, made up for the test."""

    def __init__(self, master, conf=None, checkpoint=None):
        self.sparkContext = _Context(master, conf or {}, checkpoint)
        self.conf = _Conf(conf or {})


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace_root(_Session("spark://master:7077"))


def test_cluster_uses_the_configured_folder():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/crashlake/"})
    assert workspace_root(session) == "hdfs:///shared/crashlake"
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared/crashlake/"


def test_local_session_gets_a_folder_of_its_own(spark):
    root = workspace_root(spark)
    assert root and root == workspace_root(spark)


def test_cluster_profile_sizes_partitions():
    assert int(CLUSTER_CONF["spark.sql.shuffle.partitions"]) >= 1000
    assert CLUSTER_CONF["spark.sql.adaptive.advisoryPartitionSizeInBytes"].endswith("m")


def test_command_line_runs_a_job(spark, sf001, tmp_path):
    from crashlake.__main__ import JOBS, main

    assert {"report_by_hour", "build_fact_table", "crash_etl_full_run"} <= set(JOBS)
    out = str(tmp_path / "by_hour")
    assert main(["report_by_hour", sf001, "--output", out]) == 0
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == sorted(
        tuple(r) for r in JOBS["report_by_hour"](spark, sf001).collect()
    )
