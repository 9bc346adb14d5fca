"""Session helpers: recommended settings, the shared work folder and output locations.

Jobs never build their own session; callers pass one. Intermediate tables and exports go under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``), which every executor can
reach. A separate export root can be named with ``spark.icuflow.output.dir``. Only a local
session without any checkpoint folder gets a fresh private one, so that tests run anywhere.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.icuflow.output.dir"

# Settings the jobs are designed around: adaptive execution (runtime join conversion,
# partition coalescing and skew-join splitting), UTC session time and Arrow batches for the
# few pandas steps.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.csv.parser.columnPruning.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "icuflow", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **RECOMMENDED_CONF, **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and intermediate tables.

    It is the session's checkpoint folder. When none is set, a local session gets a fresh
    private folder; a cluster session must name one, because a machine-local folder is not
    visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="icuflow-work-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for the tables that jobs export."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    return os.path.join(work_dir(spark), "icuflow-output")


def output_path(spark: SparkSession, *parts: str) -> str:
    """Location of one exported table under the output root."""
    return os.path.join(output_root(spark), *parts)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the work folder for one run's intermediate table."""
    return os.path.join(work_dir(spark), "icuflow-scratch", f"{name}-{uuid.uuid4().hex}")


def ship_code() -> None:
    """Let Python workers run this package's functions without having it installed.

    Functions of the package that run inside tasks (pandas UDFs, streaming state functions) are
    then serialised with their code instead of by module reference.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["icuflow"])
