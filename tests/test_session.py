"""Where written tables go: the shared folder from the session."""

import pytest

from panelkit.session import job_folder, shared_folder


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master, current=None):
        self.master = master
        self.current = current

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, folder):
        self.current = folder


class _Session:
    def __init__(self, master, setting=None, current=None):
        self.conf = _Conf(setting)
        self.sparkContext = _Context(master, current)


def test_cluster_session_needs_the_setting():
    with pytest.raises(RuntimeError):
        shared_folder(_Session("yarn"))


def test_setting_is_used_and_registered():
    session = _Session("yarn", setting="hdfs:///shared/checkpoints/")
    assert shared_folder(session) == "hdfs:///shared/checkpoints"
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared/checkpoints/"


def test_existing_checkpoint_folder_is_used():
    assert shared_folder(_Session("yarn", current="/mnt/shared/ck")) == "/mnt/shared/ck"


def test_job_folders_are_stable_per_job_and_input():
    session = _Session("yarn", setting="/mnt/shared")
    a = job_folder(session, "ingest", "/data/a")
    assert a == job_folder(session, "ingest", "/data/a/")
    assert a != job_folder(session, "ingest", "/data/b")
    assert a.startswith("/mnt/shared/panelkit/ingest/")
