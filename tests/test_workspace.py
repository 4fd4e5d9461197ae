import subprocess
import sys
from pathlib import Path

import pytest

import keystrand
from keystrand.workspace import Folder, materialized, get_shared_folder

JOB_SCRIPT = """
import os, sys
from keystrand.session import get_session
from keystrand.workspace import materialize

spark = get_session("exit", {"spark.master": "local[1]", "spark.checkpoint.dir": sys.argv[1]})
materialize(spark.range(3), "numbers")
assert sum(name.startswith("numbers-") for name in os.listdir(sys.argv[1])) == 2
spark.stop()
"""


def test_materialized_removes_its_table_on_exception(spark):
    shared_folder = Folder(spark, get_shared_folder(spark))
    with pytest.raises(ZeroDivisionError), materialized(spark.range(3), "scoped") as df:
        assert df.count() == 3 and len(shared_folder.names("scoped-")) == 1
        raise ZeroDivisionError
    assert shared_folder.names("scoped-") == []


def test_process_removes_only_its_own_intermediate_tables_at_exit(tmp_path):
    (tmp_path / "numbers-of-another-job").mkdir()
    subprocess.run(
        [sys.executable, "-c", JOB_SCRIPT, tmp_path],
        cwd=Path(keystrand.__file__).parents[1],
        check=True,
    )
    assert [path.name for path in tmp_path.glob("numbers-*")] == [
        "numbers-of-another-job"
    ]
