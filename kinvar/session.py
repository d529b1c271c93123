"""Spark session settings and the shared scratch folder.

Jobs that materialise intermediates or stores write them under the folder the
cluster names in ``spark.checkpoint.dir``, so lineage can be cut and an executor
loss does not recompute a whole load.  Only a local-mode session without that
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings kinvar relies on: adaptive execution measures shuffle sizes at run time, so
# joins against small sides (manifest, family, headers) become broadcasts only once their
# measured size is under the threshold, skewed shuffle partitions are split, and small
# ones are coalesced.  The 64-field conversion projection generates methods too large
# for the JIT compiler; the huge-method limit makes such stages fall back to
# interpreted evaluation, which measured faster than uncompiled generated code.
RECOMMENDED_CONF = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "kinvar",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or get a session with kinvar's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def compiled_wide_rows(spark: SparkSession) -> Iterator[None]:
    """Run the queries inside with the recommended limit on generated methods, whatever the session has.

    Spark's own default lets a projection of 64 fields become one method that the JIT compiler refuses.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), int(RECOMMENDED_CONF[name]))))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``.  When it is unset and Spark runs in local
    mode, a fresh temporary folder is created and registered, since one machine
    is the whole cluster; on a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if conf_dir:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if sc.getCheckpointDir() is not None:
        return _local_dirs.get(id(sc), sc.getCheckpointDir()).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local_dir = _local_dirs.get(id(sc))
    if local_dir is None:
        local_dir = tempfile.mkdtemp(prefix="kinvar-checkpoint-")
        _local_dirs[id(sc)] = local_dir
    sc.setCheckpointDir(local_dir)
    return local_dir


# Folders made for local-mode sessions that had no checkpoint folder, per SparkContext.
_local_dirs: dict[int, str] = {}


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for one run's output."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
