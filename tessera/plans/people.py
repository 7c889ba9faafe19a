"""People records that arrive as lines of several feeds, united into one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import work_dir
from tessera.sources.io import write_observed
from tessera.sources.parts import read_parts, touched, write_parts
from tessera.sources.tables import table

FIELDS = ["person_id", "name", "age", "city", "updated_ms"]
# One CSV field: in double quotes with inner ones doubled, or plain text without quotes.
_CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_CSV_LINE = r"\A" + ",".join([_CSV_FIELD] * len(FIELDS)) + r"\z"
# The line stands between two known values, so text after its object makes the whole invalid.
_JSON_SCHEMA = f"record array<struct<{', '.join(f'{f}: string' for f in FIELDS)}>>, complete int"
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _whole_number(text: Column, kind: str) -> Column:
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast(kind))


def _csv_fields(line: Column) -> Column:
    def field(i: int) -> Column:
        raw = F.regexp_extract(line, _CSV_LINE, i)
        inner = F.substring(raw, F.lit(2), F.length(raw) - 2)
        return F.when(raw.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(raw)

    return F.when(line.rlike(_CSV_LINE), F.struct(*[field(i).alias(f) for i, f in enumerate(FIELDS, 1)]))


def _text_fields(line: Column) -> Column:
    parts = F.split(line, r"\|", -1)
    return F.when(F.size(parts) == len(FIELDS), F.struct(*[
        F.try_element_at(parts, F.lit(i)).alias(f) for i, f in enumerate(FIELDS, 1)]))


def _json_fields(line: Column) -> Column:
    parsed = F.from_json(F.concat(F.lit('{"record":['), line, F.lit('],"complete":1}')), _JSON_SCHEMA, _JSON_OPTIONS)
    # As the value of a key, too: a line of several pieces fits into a list or an object, never into both.
    one_value = F.from_json(F.concat(F.lit('{"record":'), line, F.lit(',"complete":1}')), "complete int", _JSON_OPTIONS).complete == 1
    return F.when((parsed.complete == 1) & (F.size(parsed.record) == 1) & one_value, F.try_element_at(parsed.record, F.lit(1)))


FEEDS = {"csv": _csv_fields, "text": _text_fields, "json": _json_fields}


def parse_people(lines: DataFrame) -> DataFrame:
    """``line_id, feed, line`` with the typed fields of each line and ``rejected``.

    A line is rejected if it breaks its feed's form, has an unknown feed, or lacks a whole number in
    ``person_id`` or ``updated_ms``. Empty names and cities and ages that are no whole numbers are null.
    """
    record = reduce(lambda rest, feed: rest.when(F.col("feed") == feed, FEEDS[feed](F.col("line"))),
                    FEEDS, F.when(F.lit(False), _text_fields(F.lit(""))))
    text = lines.select("line_id", "feed", "line", record.alias("r"))
    parsed = text.select(
        "line_id", "feed", "line", _whole_number(F.col("r.person_id"), "bigint").alias("person_id"),
        F.nullif("r.name", F.lit("")).alias("name"), _whole_number(F.col("r.age"), "int").alias("age"),
        F.nullif("r.city", F.lit("")).alias("city"), _whole_number(F.col("r.updated_ms"), "bigint").alias("updated_ms"))
    return parsed.withColumn("rejected", F.col("person_id").isNull() | F.col("updated_ms").isNull())


def newest_people(parsed: DataFrame) -> DataFrame:
    """Each person's newest accepted record as a whole; of equally new ones, that of the last line."""
    kept = F.struct(*[F.col(c) for c in ("name", "age", "city", "updated_ms", "feed")])
    return (parsed.where(~F.col("rejected")).groupBy("person_id")
            .agg(F.max_by(kept, F.struct("updated_ms", "line_id")).alias("r")).select("person_id", "r.*"))


def _parsed_once(lines: DataFrame) -> tuple[DataFrame, dict]:
    """The parsed lines, stored so that no output parses them again, and how many were read, accepted and rejected."""
    parsed, path = parse_people(lines), work_dir(lines.sparkSession, "parsed-people")
    rejected = F.count_if("rejected")
    totals = write_observed(parsed, path, read=F.count(F.lit(1)), accepted=F.count(F.lit(1)) - rejected, rejected=rejected)
    return lines.sparkSession.read.schema(parsed.schema).parquet(path), totals


def merge_feeds(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write ``people`` and the unchanged rejected lines (``quarantine``) below ``out_dir``; return the people."""
    parsed, _ = _parsed_once(lines)
    (parsed.where(F.col("rejected")).select("line_id", "feed", "line")
     .write.mode("errorifexists").parquet(f"{out_dir}/quarantine"))
    people = newest_people(parsed)
    people.write.mode("errorifexists").parquet(f"{out_dir}/people")
    return lines.sparkSession.read.schema(people.schema).parquet(f"{out_dir}/people")


HISTORY_SCHEMA = ("person_id bigint, valid_from_ms bigint, valid_to_ms bigint, name string, age int, city string, feed string, "
                  "line_id bigint")


def merge_history(lines: DataFrame, path: str) -> DataFrame:
    """Merge a batch of feed lines into the stored history at ``path``, and return the history.

    A record holds from its ``updated_ms`` until the person's next one; of equally new records the last line counts. Late
    records take their place. Batches may come in any order and more than once. Only parts with a person of the batch are
    rewritten. Rejected lines are added to ``quarantine`` and each batch's numbers of lines to ``report``, both below ``path``.
    """
    spark = lines.sparkSession
    parsed, totals = _parsed_once(lines)
    parsed.where("rejected").select("line_id", "feed", "line").write.mode("append").parquet(f"{path}/quarantine")
    new = parsed.where("NOT rejected").withColumnRenamed("updated_ms", "valid_from_ms")
    parts = touched(new, "person_id")
    if parts:
        record = ["name", "age", "city", "feed", "line_id"]
        stored = read_parts(spark, f"{path}/history", HISTORY_SCHEMA, parts)
        records = (new.select("person_id", "valid_from_ms", *record).unionByName(stored.drop("valid_to_ms"))
                   .groupBy("person_id", "valid_from_ms").agg(F.max_by(F.struct(*record), "line_id").alias("r")))
        until = F.lead("valid_from_ms").over(Window.partitionBy("person_id").orderBy("valid_from_ms"))
        write_parts(records.select("person_id", "valid_from_ms", until.alias("valid_to_ms"), "r.*"),
                    f"{path}/history", parts, "person_id", ["person_id"])
    spark.createDataFrame([totals]).coalesce(1).write.mode("append").json(f"{path}/report")
    return read_parts(spark, f"{path}/history", HISTORY_SCHEMA)


def run_feeds_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_feeds(table(spark, data_dir, "people_lines"), work_dir(spark, "people"))


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_history(table(spark, data_dir, "people_lines"), work_dir(spark, "people-history"))
