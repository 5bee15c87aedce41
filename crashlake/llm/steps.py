"""Intermediate results kept as compressed tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashlake.session import new_run_folder

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Step:
    """``rows`` written to a new folder and read back, so that later steps don't depend on earlier executors.

    The shuffle files of the write aren't needed again and are freed at its end.
    """

    def __init__(self, rows: DataFrame) -> None:
        self._spark = spark = rows.sparkSession
        self._path = new_run_folder(spark, "corpus_steps")
        before = spark.conf.get(FREE_SHUFFLES, "false")
        spark.conf.set(FREE_SHUFFLES, "true")
        try:
            rows.select("*").write.parquet(self._path, compression="zstd")
        finally:
            spark.conf.set(FREE_SHUFFLES, before)
        self.rows = spark.read.schema(rows.schema).parquet(self._path)

    def remove(self) -> None:
        """Delete the folder that this step made. Store first whatever is still to be computed from its rows."""
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` as a :class:`Step` that stays."""
    return Step(rows).rows
