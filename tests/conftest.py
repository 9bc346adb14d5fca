from __future__ import annotations

import os
import tempfile

import pytest

from icuflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="icuflow-test-")
    session = build_session(
        "local[4]",
        app_name="icuflow-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.icuflow.output.dir": os.path.join(work, "out"),
            "spark.checkpoint.dir": os.path.join(work, "checkpoints"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
