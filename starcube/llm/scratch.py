"""Intermediate tables that survive executor loss and free disk space as early as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starcube.runtime import new_folder_path, session_settings

_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class ScratchTable:
    """Rows computed once into a new folder below ``spark.checkpoint.dir``, and read as ``rows``.

    Spark drops the shuffle files that led to them as soon as they are written.
    """

    def __init__(self, df: DataFrame) -> None:
        spark = df.sparkSession
        self._folder = new_folder_path(spark, "scratch")
        with session_settings(spark, _SHUFFLE_CLEANUP_CONFIG):
            df.write.parquet(self._folder)
        self.rows = spark.read.schema(df.schema).parquet(self._folder)

    def discard(self) -> None:
        """Delete this table's folder. Call only when nothing will read it again."""
        sc = self.rows.sparkSession.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back. The table is not deleted."""
    return ScratchTable(df).rows
