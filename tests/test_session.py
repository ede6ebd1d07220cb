import os
from types import SimpleNamespace

import pytest

from framewise.session import warehouse, work_dir


def session(master: str, folder: str) -> SimpleNamespace:
    return SimpleNamespace(conf={"spark.sql.warehouse.dir": folder}, sparkContext=SimpleNamespace(master=master))


def test_a_cluster_needs_a_shared_warehouse():
    unset = f"file:{os.getcwd()}/spark-warehouse"
    assert warehouse(session("local[2]", unset)) == unset
    assert warehouse(session("yarn", "hdfs://host/warehouse/")) == "hdfs://host/warehouse"
    assert warehouse(session("yarn", "file:/mnt/shared/warehouse")) == "file:/mnt/shared/warehouse"
    with pytest.raises(ValueError, match="share"):
        warehouse(session("yarn", unset))


def test_jobs_on_a_cluster_without_a_warehouse_write_to_the_checkpoint_folder():
    here = session("spark://host:7077", f"file:{os.getcwd()}/spark-warehouse")
    here.sparkContext.getCheckpointDir = lambda: "hdfs://host/checkpoints/"
    assert work_dir(here, "job", "run") == "hdfs://host/checkpoints/framewise/job/run"
    here.sparkContext.getCheckpointDir = lambda: None
    with pytest.raises(ValueError, match="share"):
        work_dir(here, "job", "run")
