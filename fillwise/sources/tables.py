"""Table sinks, scratch locations and layer publishing."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the cluster's shared checkpoint directory.

    The base is the session's ``spark.checkpoint.dir`` (or the context's
    checkpoint directory). Jobs write intermediate tables and durable state
    there, so every executor can read them back after losing its peers.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder all executors share"
            )
        # A single-machine session has no shared storage to name; it gets its
        # own folder, registered as the checkpoint directory for the session.
        base = tempfile.mkdtemp(prefix="fillwise-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/fillwise/{name}-{uuid.uuid4().hex}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, set up as in :func:`scratch_dir`."""
    scratch_dir(spark, "probe")
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` under the checkpoint directory and read on from there.

    Jobs that read one relation many times (quality checks over every layer)
    compute it once; a lost executor re-reads the checkpoint instead of
    recomputing the whole lineage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` read back from new files below the checkpoint directory, which ``name`` tells apart.

    Its size is then known, so a small side of a join moves to the large one,
    and readers of a few columns read only these.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any store that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def file_names(spark: SparkSession, path: str) -> list[str]:
    """The names in the folder at ``path``, none where there is no folder."""
    if not path_exists(spark, path):
        return []
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return [f.getPath().getName() for f in place.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(place)]


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """The versions of the table at ``path``, and whether each was written to its end."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(folder):
        return {}
    names = [f.getPath().getName() for f in store.listStatus(folder)]
    child = spark._jvm.org.apache.hadoop.fs.Path
    return {
        int(n.removeprefix("version=")): store.exists(child(f"{path}/{n}/_SUCCESS"))
        for n in names
        if n.startswith("version=")
    }


def current_version(spark: SparkSession, path: str) -> str:
    """The folder of the newest complete version of the table at ``path``."""
    complete = [v for v, done in _versions(spark, path).items() if done]
    if not complete:
        raise FileNotFoundError(f"no complete table at {path}")
    return f"{path}/version={max(complete)}"


def replace_table(
    df: DataFrame, path: str, partitions: int | None = None, partition_by: str | None = None
) -> int:
    """Write ``df`` as the next version of the table at ``path``; return its row count.

    Readers see it when it is complete. A write that fails leaves the version
    before it in place. Earlier versions are kept. The count comes from an
    observation on the same write, so the data is read once.
    """
    obs = Observation("rows_written")
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if partitions is not None:
        out = out.repartition(partitions)
    version = max(_versions(df.sparkSession, path), default=0) + 1
    writer = out.write.option("compression", "zstd")
    writer = writer.partitionBy(partition_by) if partition_by else writer
    writer.parquet(f"{path}/version={version}")
    return int(obs.get["rows"])


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the newest complete version written by :func:`replace_table`."""
    return spark.read.parquet(current_version(spark, path))


def _make_way(spark: SparkSession, namespace: str, name: str) -> None:
    """Free a name of the catalog, whatever kind of relation has it, without deleting data."""
    if not spark.catalog.tableExists(f"{namespace}.{name}"):
        return
    kind = spark.catalog.getTable(f"{namespace}.{name}").tableType
    qualified = f"`{namespace}`.`{name}`"
    if kind == "VIEW":
        spark.sql(f"DROP VIEW {qualified}")
    elif kind == "EXTERNAL":
        spark.sql(f"DROP TABLE {qualified}")  # its files stay
    else:
        spark.sql(f"ALTER TABLE {qualified} RENAME TO `{namespace}`.`{name}_{uuid.uuid4().hex}`")


def publish_layers(
    spark: SparkSession,
    relations: dict[tuple[str, str], DataFrame],
    durable: bool = False,
    location: str | None = None,
) -> DataFrame:
    """Publish relations under layer namespaces such as ``staging`` and ``marts``.

    ``relations`` maps ``(namespace, name)`` to a DataFrame. They are published
    as a group: each is written as a new version under ``location``, and once
    all are written, the names change over from the earlier relations. A run
    that fails while it computes or writes leaves readers on the whole earlier
    set. With ``durable`` relations become tables of the catalog and
    ``location`` defaults to a folder of the warehouse; otherwise they become
    views and ``location`` defaults to a new scratch folder.

    Returns one row per published relation with the rows readable under its
    name after publishing.
    """
    if location is None and durable:
        location = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/published"
    location = location or scratch_dir(spark, "published")
    files = {}
    for (namespace, name), df in relations.items():
        path = f"{location.rstrip('/')}/{namespace}/{name}"
        replace_table(df, path)
        files[namespace, name] = current_version(spark, path)
    for (namespace, name), path in files.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
        _make_way(spark, namespace, name)
        if durable:
            spark.sql(f"CREATE TABLE `{namespace}`.`{name}` USING parquet LOCATION '{path}'")
        else:
            spark.sql(f"CREATE VIEW `{namespace}`.`{name}` AS SELECT * FROM parquet.`{path}`")
    counts = [(*key, spark.table(f"`{key[0]}`.`{key[1]}`").count()) for key in files]
    return spark.createDataFrame(
        counts, "namespace string, relation string, row_count bigint"
    )
