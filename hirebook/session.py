"""Session settings the jobs rely on, and the shared folder for checkpoints and outputs."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC session zone, adaptive execution with skew handling,
# JSON objects whose last repeated key wins, and no constraint propagation: request
# decoding stages many aliased expressions, and deriving constraints through them grows
# combinatorially in the optimizer while adding no filter a scan could use.
SESSION_DEFAULTS = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "hirebook", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on (idempotent)."""
    for key in ("spark.sql.session.timeZone", "spark.sql.variant.allowDuplicateKeys",
                "spark.sql.constraintPropagation.enabled"):
        spark.conf.set(key, SESSION_DEFAULTS[key])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a private folder of its own, which is then recorded in the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="hirebook-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def work_path(spark: SparkSession, kind: str, *keys: str) -> str:
    """A stable folder under the checkpoint root for one job and one set of inputs.

    The same job over the same inputs gets the same folder, so a rerun resumes from what
    was committed before instead of starting over.
    """
    digest = hashlib.sha1("\x1f".join(keys).encode()).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "hirebook", kind, digest)
