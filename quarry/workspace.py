"""Where jobs keep what they write.

Jobs that store tables (managed tables, wide tables, checkpoints, stream sinks) put them
under the shared folder the cluster names in ``spark.checkpoint.dir``. That folder is
reachable from every executor, so written tables survive the loss of an executor and
can cut long lineages. Each run takes a fresh sub-folder and a fresh database, so runs
never see each other's tables.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def check_identifier(name: str) -> str:
    """Refuse anything but a plain identifier, so names are never spliced into SQL."""
    if not isinstance(name, str) or not _NAME.fullmatch(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def quote(name: str) -> str:
    return f"`{check_identifier(name)}`"


@dataclass(frozen=True)
class Workspace:
    """A fresh folder and database for one run of a job."""

    spark: SparkSession
    root: str
    database: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(self, name: str) -> str:
        return f"{quote(self.database)}.{quote(name)}"


def new_workspace(spark: SparkSession, name: str) -> Workspace:
    """Create a run folder under the shared folder and a database located in it."""
    check_identifier(name)
    run = uuid.uuid4().hex[:16]
    root = f"{shared_dir(spark)}/quarry/{name}-{run}"
    database = f"quarry_{name}_{run}".lower()
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote(database)} LOCATION '{root}/warehouse'"
    )
    return Workspace(spark, root, database)
