"""Session settings the jobs are designed around."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans at each shuffle from measured sizes: it
# coalesces small partitions, switches a join to broadcast when one side
# turns out small, and splits partitions of a hot key in sort-merge joins.
# Timestamps are read and written in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str = "fillwise", master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`, overridden by ``conf``.

    On a cluster also set ``spark.checkpoint.dir`` to shared storage, and
    size ``spark.sql.shuffle.partitions`` to the data (adaptive execution
    coalesces partitions that turn out small).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED_CONF, **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
