"""Streams of plain text lines: taking in the raw traffic log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import work_dir
from tessera.sources.tables import files_within

FIELDS = ["ts_ms", "phone", "device", "ip", "host", "category", "up_packets", "down_packets", "upload", "download", "status"]
NUMBERS = {"ts_ms", "up_packets", "down_packets", "upload", "download"}
TRAFFIC_SCHEMA = ", ".join(f"{f} {'bigint' if f in NUMBERS else 'string'}" for f in FIELDS)


def file_lines(spark: SparkSession, folder: str, file_glob: str = "*.parquet") -> DataFrame:
    """Text lines (column ``line``) read as a stream from the Parquet files of ``folder``, or from folders of files in it."""
    return spark.readStream.schema("line string").parquet(files_within(folder, file_glob))


def parse_records(lines: DataFrame) -> DataFrame:
    """``line``, the typed fields of a traffic record, and ``rejected``.

    A record has exactly eleven tab-separated fields, and its numbers are plain digits that fit 64 bits.
    """
    parts = F.split("line", "\t", -1)
    text = {f: F.try_element_at(parts, F.lit(i)) for i, f in enumerate(FIELDS, 1)}
    typed = {f: F.when(t.rlike(r"\A[0-9]+\z"), t.try_cast("bigint")) if f in NUMBERS else t for f, t in text.items()}
    parsed = lines.select("line", F.coalesce(F.size(parts) != len(FIELDS), F.lit(True)).alias("_other_size"),
                          *[c.alias(f) for f, c in typed.items()])
    bad = reduce(lambda a, b: a | b, [F.col(f).isNull() for f in FIELDS if f in NUMBERS], F.col("_other_size"))
    return parsed.withColumn("rejected", bad).drop("_other_size")


def ingest_traffic(lines: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Append the records of all lines that have arrived to ``records``, and the other lines to ``quarantine``.

    Both lie below ``out_dir``, one folder per batch. A batch that is run again after a stop overwrites
    its own folders, so no line is lost or repeated.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_records(batch)
        parsed.where(~F.col("rejected")).select(FIELDS).write.mode("overwrite").parquet(f"{out_dir}/records/batch_id={batch_id}")
        (parsed.where(F.col("rejected")).select("line")
         .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}"))

    (lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
     .trigger(availableNow=True).start().awaitTermination())


def run_traffic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the folder's traffic log to its end and return the records taken in."""
    base = work_dir(spark, "traffic-ingest")
    ingest_traffic(file_lines(spark, data_dir, "traffic_lines.parquet"), base, f"{base}/checkpoint")
    return spark.read.schema(TRAFFIC_SCHEMA).parquet(f"{base}/records").select(FIELDS)
