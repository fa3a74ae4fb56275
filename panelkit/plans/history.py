"""Pollutant-history features in a stored table that late readings and corrections bring up to date.

A late or corrected reading changes every later smoothed value of its commune, but
nothing of any other. So a batch of readings replaces the features of the communes
in it and leaves all other files as they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans import inputs
from panelkit.session import RunFolder
from panelkit.sources.pollutants import READING_COLUMNS, accepted_rows, current_readings
from panelkit.sources.tables import POLLUTANTS, read_table

FEATURE_COLUMNS = ["ninsee", "date", *[f"smoothed_{p}{lag}" for p in POLLUTANTS for lag in ("", "_l2", "_l3")]]
#: Readings lie in so many parts by commune, so that a batch reads only those of its communes.
PARTS = 64


class HistoryStore:
    """A folder with one subfolder for each applied batch, and a ledger of them.

    A batch counts once its line is in the ledger, which is written last: after a
    failure, applying it again starts anew, and afterwards changes nothing. Only one
    writer may apply batches at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _entries(self) -> list:
        ledger = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/ledger")
        if not ledger.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(ledger):
            return []
        return self.spark.read.parquet(f"{self.path}/ledger").orderBy("version").collect()

    def apply(self, batch: str, raw: DataFrame) -> bool:
        """Take in a batch of raw readings under a name of its own; False if it had been taken in before."""
        entries = self._entries()
        if batch in [e.batch for e in entries]:
            return False
        version, folder = len(entries) + 1, f"{self.path}/{len(entries) + 1}-{uuid.uuid4().hex[:8]}"
        part = F.pmod(F.xxhash64("ninsee"), F.lit(PARTS)).alias("part")
        accepted_rows(raw).select("*", part).write.partitionBy("part").parquet(f"{folder}/readings")
        new = self.spark.read.schema(self._readings_schema(raw)).parquet(f"{folder}/readings")
        new.select("ninsee", "part").distinct().withColumn("version", F.lit(version)).write.parquet(f"{folder}/communes")
        touched = self.spark.read.parquet(f"{folder}/communes")
        parts = [r.part for r in touched.select("part").distinct().collect()]
        rows = new
        for e in entries:
            rows = rows.unionByName(self.spark.read.schema(new.schema).parquet(f"{e.folder}/readings"))
        current = current_readings(rows.filter(F.col("part").isin(parts)).join(touched, "ninsee", "left_semi"))
        inputs.history_features(current).select(*FEATURE_COLUMNS, F.lit(version).alias("version")).write.parquet(f"{folder}/features")
        self.spark.createDataFrame([(version, batch, folder)], "version int, batch string, folder string").write.mode("append").parquet(f"{self.path}/ledger")
        return True

    @staticmethod
    def _readings_schema(raw: DataFrame) -> str:
        types = {f.name: f.dataType.simpleString() for f in accepted_rows(raw).schema}
        return ", ".join([f"{c} {types[c]}" for c in READING_COLUMNS] + ["part long"])

    def features(self) -> DataFrame:
        """The features as they are now, with the ``version`` that each commune's come from."""
        folders = [e.folder for e in self._entries()]
        if not folders:
            raise ValueError(f"no batch has been applied to {self.path}")
        latest = self.spark.read.parquet(*[f"{f}/communes" for f in folders]).groupBy("ninsee").agg(F.max("version").alias("version"))
        return self.spark.read.parquet(*[f"{f}/features" for f in folders]).join(latest, ["ninsee", "version"]).select(*FEATURE_COLUMNS, "version")


def refresh_lagged_features(spark: SparkSession, data_dir: str, cutoff: str | None = None) -> DataFrame:
    """History features stored at a cut-off and then brought up to date with all readings received since.

    The cut-off is a time; by default it is one day before the latest reading arrived.
    """
    raw = read_table(spark, data_dir, "pollutant_daily")
    latest = raw.agg((F.max("received_at") - F.expr("interval 1 day")).cast("string")).first()[0]
    late = F.coalesce(F.col("received_at") >= F.lit(cutoff or latest).cast("timestamp"), F.lit(False))
    store = HistoryStore(spark, RunFolder(spark, "refresh_lagged_features").table("history"))
    store.apply("first", raw.filter(~late))
    store.apply("since then", raw.filter(late))
    return store.features().select(*FEATURE_COLUMNS)
