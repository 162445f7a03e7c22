"""Session helpers: settings the jobs rely on and the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for. AQE re-plans joins from runtime sizes (so small
# dimensions are broadcast and large ones sort-merge joined) and splits skewed join
# partitions; ANSI mode makes bad casts fail instead of silently nulling.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime SQL settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut lineage and stage intermediate tables there, never in a machine-local
    folder. The setting is read from the session; it must be set by whoever runs
    the job (tests set their own when it is unset).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint folder for one staged table."""
    return f"{checkpoint_root(spark)}/starloom/{name}-{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by executor Python workers (once per application).

    Jobs that run Python on executors (workbook decoding, Arrow-batched UDFs) call
    this. An installed package is left alone; a source checkout is zipped into the
    shared checkpoint folder and added with ``addPyFile``, as ``--py-files`` would.
    """
    import importlib.util
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    if "site-packages" in package_dir or importlib.util.find_spec("starloom") is None:
        _SHIPPED.add(sc.applicationId)
        return
    root = checkpoint_root(spark)
    local = root[len("file:"):] if root.startswith("file:") else root
    folder = os.path.join(local, "starloom", "py") if local.startswith("/") else tempfile.mkdtemp()
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"starloom-{sc.applicationId}-{uuid.uuid4().hex}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        base = os.path.dirname(package_dir)
        for dirpath, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    z.write(full, os.path.relpath(full, base))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
