"""Intermediate tables that outlive the executors that computed them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotestar.session import checkpoint_root

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise(table: DataFrame) -> DataFrame:
    """Compute a table once into the shared checkpoint folder and cut its lineage there.

    The shuffle files behind it are deleted at once, as nothing reads them again; otherwise they
    would take up the executors' disks until the driver next collects its garbage.
    """
    spark = table.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        return table.select("*").checkpoint()
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
