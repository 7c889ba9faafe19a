"""Access-log and traffic-log analyses, with visitor addresses located in ``ip_ranges``.

Locating addresses is a range join (``lo <= ip <= hi``). The overlapping
ranges are first turned into disjoint segments carrying the province of the
containing range with the greatest ``lo`` (a small job on the lookup table),
so each address matches at most one segment. Visits are reduced to distinct
address numbers (with their visit counts or byte sums) before that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.addresses import ip_number, pad_ip, url_course, url_teacher
from tessera.functions.text import WHITESPACE_CLASS, split_tokens
from tessera.operators.joins import disjoint_segments, join_range
from tessera.operators.ranking import global_row_number, group_row_number, top_n_per_group
from tessera.session import work_dir
from tessera.sources.tables import table
from tessera.streaming.lines import parse_records

# Province reported for visits whose address is missing, malformed or in no range.
UNKNOWN_PROVINCE = "未知"


def visits_by_province(access: DataFrame, ranges: DataFrame) -> DataFrame:
    """Visits per province; unknown or unmatched addresses count under '未知'."""
    per_ip = (access.select(ip_number("ip").alias("ip_number"))
              .groupBy("ip_number").agg(F.count(F.lit(1)).alias("n")))
    located = _attach_province(per_ip, ranges)
    return located.groupBy("province").agg(F.sum("n").alias("n"))


def _attach_province(per_ip: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``province`` to rows carrying ``ip_number``; no match or NULL gives '未知'."""
    segments = disjoint_segments(ranges.select("lo", "hi", "province"), "province")
    located = join_range(per_ip, "ip_number", segments, how="left").drop("lo", "hi")
    return located.withColumn("province", F.coalesce("province", F.lit(UNKNOWN_PROVINCE)))


def ip_range_matches(access: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every (visit, containing range) pair; unmatched visits once with NULL range columns."""
    visits = access.select("ts", "ip", ip_number("ip").alias("ip_number"))
    matched = join_range(visits, "ip_number", ranges.select("lo", "hi", "province"), how="left")
    return matched.select("ts", "ip", "ip_number", "lo", "hi", "province")


def padded_addresses(access: DataFrame) -> DataFrame:
    """Each visit with its address padded to three digits per part."""
    return access.select("ts", "ip", pad_ip("ip").alias("ip_padded"))


def teacher_visits(access: DataFrame) -> DataFrame:
    """Visit count per (course, teacher) from course-page URLs."""
    pages = access.where(F.col("url").isNotNull()).select(
        url_course("url").alias("course"), url_teacher("url").alias("teacher"))
    return pages.groupBy("course", "teacher").agg(F.count(F.lit(1)).alias("visits"))


def top_teachers(access: DataFrame, n: int = 1) -> DataFrame:
    """The n most visited teachers of each course (ties: smaller teacher)."""
    ranked = top_n_per_group(teacher_visits(access), ["course"],
                             [F.col("visits").desc(), F.col("teacher")], n)
    return ranked.select("course", "teacher", "visits", F.col("rank").cast("int"))


def teacher_visit_ranks(access: DataFrame) -> DataFrame:
    """Each (course, teacher) with visits, its rank in the course and its rank over all pairs."""
    counts = teacher_visits(access)
    in_course = group_row_number(counts, ["course"], [F.col("visits").desc(), F.col("teacher")],
                                 "group_rank")
    ranked = global_row_number(in_course, [F.col("visits").desc(), F.col("course"),
                                           F.col("teacher")], "global_rank")
    return ranked.select("course", "teacher", "visits", F.col("group_rank").cast("int"),
                         F.col("global_rank").cast("bigint"))


def province_top_courses(access: DataFrame, ranges: DataFrame, k: int = 3) -> DataFrame:
    """Per visitor province, the k courses with most visits (ties: smaller course)."""
    per_ip_course = (access.where(F.col("url").isNotNull())
                     .select(ip_number("ip").alias("ip_number"), url_course("url").alias("course"))
                     .groupBy("ip_number", "course").agg(F.count(F.lit(1)).alias("visits")))
    located = _attach_province(per_ip_course, ranges)
    counts = located.groupBy("province", "course").agg(F.sum("visits").alias("visits"))
    ranked = top_n_per_group(counts, ["province"], [F.col("visits").desc(), F.col("course")], k)
    return ranked.select("province", "course", "visits", F.col("rank").cast("int"))


_GROUP = "([01]?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])"
VISITOR_FUNCTION = rf"""
CREATE OR REPLACE TEMPORARY FUNCTION visitor_address(ip STRING) RETURNS STRING
COMMENT 'An IPv4 address with three digits per group; NULL for anything else'
RETURN CASE WHEN regexp_like(ip, r'^{WHITESPACE_CLASS}*({_GROUP}[.]){{3}}{_GROUP}{WHITESPACE_CLASS}*\z')
            THEN array_join(transform(split(regexp_replace(ip, r'{WHITESPACE_CLASS}', ''), '[.]'), part -> lpad(part, 3, '0')), '.') END
"""


def register_visitor_address(spark: SparkSession) -> None:
    """Make ``visitor_address(ip)`` callable from any SQL statement of the session; Spark inlines it."""
    spark.sql(VISITOR_FUNCTION)


def visitor_sessions(access: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Visits grouped per visitor into sessions with no pause longer than ``gap``.

    A visitor is a normalised address; visits without a valid one are left out. One address may stand for very many
    visits, so each hour of a visitor is read by itself, and only its first and last visit and its last session start
    are passed on to the hours that follow.
    """
    register_visitor_address(access.sparkSession)
    pause = F.expr(f"INTERVAL {gap}")
    visits = (access.select(F.expr("visitor_address(ip)").alias("visitor"), "ts", "url", "bytes", F.date_trunc("hour", "ts").alias("_hour"))
              .where("visitor IS NOT NULL"))
    in_hour = Window.partitionBy("visitor", "_hour").orderBy("ts")
    marked = (visits.withColumn("_start", F.when(F.col("ts") > F.lag("ts").over(in_hour) + pause, F.col("ts")))
              .withColumn("_start", F.max("_start").over(in_hour.rowsBetween(Window.unboundedPreceding, 0))))

    by_hour = Window.partitionBy("visitor").orderBy("_hour")
    last = F.lag("_last").over(by_hour)
    hours = (marked.groupBy("visitor", "_hour").agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.max("_start").alias("_inner"))
             .withColumn("_opened", F.when(last.isNull() | (F.col("_first") > last + pause), F.col("_first")))
             .withColumn("_before", F.last(F.coalesce("_inner", "_opened"), True).over(by_hour.rowsBetween(Window.unboundedPreceding, -1)))
             .select("visitor", "_hour", F.coalesce("_opened", "_before").alias("_running")))
    return (marked.join(hours, ["visitor", "_hour"]).groupBy("visitor", F.coalesce("_start", "_running").alias("session_start")).agg(
                F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("visits"),
                F.count_distinct("url").alias("pages"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")))


def visit_phones(access: DataFrame, lines: DataFrame) -> DataFrame:
    """Each visit with the phone last seen at its address in the traffic log, and when (``seen_ms``).

    A line at the moment of the visit counts; of phones seen at one moment, the smaller is taken. Visits without a
    valid address, or before the first line of theirs, have nulls. One address may stand for very many visits and
    lines, so each hour of it is read by itself, and only the last phone of each is passed on to the hours that follow.
    """
    hour = F.expr("_ms div 3600000").alias("_hour")
    visits = access.select("ts", "ip", "url", ip_number("ip").alias("_address"), F.unix_millis("ts").alias("_ms"))
    seen = (parse_records(lines).where(~F.col("rejected"))
            .select(ip_number("ip").alias("_address"), F.col("ts_ms").alias("_ms"), "phone").where("_address IS NOT NULL"))
    events = visits.unionByName(seen, allowMissingColumns=True).select("*", hour)
    line = F.when(F.col("phone").isNotNull(), F.struct("_ms", "phone"))
    so_far = (Window.partitionBy("_address", "_hour").orderBy("_ms", F.col("phone").isNull(), F.col("phone").desc())
              .rowsBetween(Window.unboundedPreceding, 0))
    in_hour = events.withColumn("_seen", F.last(line, True).over(so_far)).where("phone IS NULL").drop("phone")

    earlier = Window.partitionBy("_address").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.min(F.when(F.col("phone").isNotNull(), F.struct((-F.col("_ms")).alias("_age"), "phone")))
    hours = (events.where("_address IS NOT NULL").groupBy("_address", "_hour").agg(newest.alias("_newest"))
             .select("_address", "_hour", F.last("_newest", True).over(earlier).alias("_before")))
    return in_hour.join(hours, ["_address", "_hour"], "left").select(
        "ts", "ip", "url", F.coalesce("_seen.phone", "_before.phone").alias("phone"),
        F.coalesce("_seen._ms", -F.col("_before._age")).alias("seen_ms"))


def site_outages(access: DataFrame, min_failures: int = 3) -> DataFrame:
    """Stretches of the whole log without a single success, with at least ``min_failures`` failed requests.

    A request fails with status 500 or more. An outage is all failures between two successive successes; a failure at
    the very moment of a success is in none. ``recovered`` is the success that ended it, null if none did.
    The log is one sequence, so each minute is read by itself, and one row a minute tells the others its successes.
    """
    failed = F.col("status") >= 500
    requests = access.select("ts", F.when(failed, F.col("ip")).alias("ip"), F.date_trunc("minute", "ts").alias("_minute"),
                             F.when(~failed, F.col("ts")).alias("_success"))
    minute = Window.partitionBy("_minute")
    near = requests.select("*", F.max("_success").over(minute.orderBy("ts")).alias("_last"),
                           F.min("_success").over(minute.orderBy(F.desc("ts"))).alias("_next")).where("_success IS NULL")

    def beyond(column: str, order) -> Column:
        return F.last(column, True).over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1))

    minutes = (requests.groupBy("_minute").agg(F.min("_success").alias("_first"), F.max("_success").alias("_final"))
               .select("_minute", beyond("_final", F.asc("_minute")).alias("_before"), beyond("_first", F.desc("_minute")).alias("_after")))
    failures = near.join(minutes, "_minute").select(
        "ts", "ip", F.coalesce("_last", "_before").alias("_last"), F.coalesce("_next", "_after").alias("recovered"))
    return (failures.where("_last IS NULL OR _last < ts").groupBy("_last", "recovered").agg(
                F.min("ts").alias("outage_start"), F.max("ts").alias("outage_end"), F.count(F.lit(1)).alias("failures"),
                F.count_distinct("ip").alias("visitors"))
            .where(F.col("failures") >= min_failures)
            .select("outage_start", "outage_end", "failures", "visitors", "recovered"))


# ------------------------------------------------------------ traffic log

_DIGITS = "^[0-9]+\\z"


def parse_traffic(lines: DataFrame) -> DataFrame:
    """Split each tab-separated line; mark it rejected when it cannot be totalled.

    Fields are split on tab with every empty field kept. ``phone`` is field 1,
    ``upload`` the third and ``download`` the second field from the end, so
    positions hold even when a line lost a tab. A line is rejected with fewer
    than 5 fields or when a measure is not a plain digit run fitting 64 bits.
    """
    fields = F.split(F.col("line"), "\t", -1)
    n = F.size(fields)
    up_text = F.try_element_at(fields, F.lit(-3))
    down_text = F.try_element_at(fields, F.lit(-2))
    up = F.when(up_text.rlike(_DIGITS), up_text.try_cast("bigint"))
    down = F.when(down_text.rlike(_DIGITS), down_text.try_cast("bigint"))
    parsed = lines.select(
        "line", F.try_element_at(fields, F.lit(2)).alias("phone"),
        F.try_element_at(fields, F.lit(4)).alias("client_ip"),
        F.when(n >= 5, up).alias("upload"), F.when(n >= 5, down).alias("download"))
    return parsed.withColumn(
        "rejected", F.col("upload").isNull() | F.col("download").isNull())


def traffic_totals(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Upload, download and total bytes per phone over the accepted lines.

    ``strict=True`` fails the job on the first rejected line instead of
    leaving it out.
    """
    parsed = parse_traffic(lines)
    if strict:
        # Part of the summed value, so that no plan can leave the check out.
        fail = F.raise_error(F.concat(F.lit("bad traffic line: "), F.coalesce("line", F.lit("NULL"))))
        ok = parsed.withColumn("upload", F.when(F.col("rejected"), fail.cast("bigint"))
                               .otherwise(F.col("upload")))
    else:
        ok = parsed.where(~F.col("rejected"))
    return (ok.groupBy("phone").agg(F.sum("upload").alias("upload"),
                                    F.sum("download").alias("download"))
            .withColumn("total", F.col("upload") + F.col("download")))


def write_traffic_totals(lines: DataFrame, out_path: str, quarantine_path: str,
                         strict: bool = False) -> None:
    """Write one tab-separated line per phone to a new folder and rejected lines to quarantine.

    Both writes fail if their folder already exists.
    """
    totals = traffic_totals(lines, strict)
    (totals.select(F.concat_ws("\t", F.coalesce("phone", F.lit("")),
                               F.col("upload").cast("string"), F.col("download").cast("string"),
                               F.col("total").cast("string")).alias("value"))
     .write.mode("errorifexists").text(out_path))
    (parse_traffic(lines).where(F.col("rejected")).select(F.col("line").alias("value"))
     .write.mode("errorifexists").text(quarantine_path))


def read_traffic_totals(spark: SparkSession, path: str) -> DataFrame:
    """The rows written by :func:`write_traffic_totals`."""
    fields = F.split("value", "\t", -1)
    return (spark.read.option("lineSep", "\n").text(path)
            .select(fields[0].alias("phone"), *[fields[i].cast("bigint").alias(name) for i, name in
                                                enumerate(["upload", "download", "total"], 1)]))


def traffic_line_profile(lines: DataFrame) -> DataFrame:
    """One row: number of lines and total fields under Java split rules."""
    return lines.agg(F.count(F.lit(1)).alias("lines"),
                     F.coalesce(F.sum(F.size(split_tokens("line", "\t"))), F.lit(0))
                     .cast("bigint").alias("fields"))


def traffic_by_province(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """Traffic bytes per province of the client address (field 3) of accepted lines."""
    ok = parse_traffic(lines).where(~F.col("rejected"))
    per_ip = (ok.select(ip_number("client_ip").alias("ip_number"), "upload", "download")
              .groupBy("ip_number").agg(F.sum("upload").alias("upload"),
                                        F.sum("download").alias("download")))
    located = _attach_province(per_ip, ranges)
    return (located.groupBy("province").agg(F.sum("upload").alias("upload"),
                                             F.sum("download").alias("download"))
            .withColumn("total", F.col("upload") + F.col("download")))


# ------------------------------------------------------ jobs over a folder


def run_visits_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits_by_province(table(spark, data_dir, "access_log"),
                              table(spark, data_dir, "ip_ranges"))


def run_ip_range_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return ip_range_matches(table(spark, data_dir, "access_log"),
                            table(spark, data_dir, "ip_ranges"))


def run_padded_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return padded_addresses(table(spark, data_dir, "access_log"))


def run_top_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_teachers(table(spark, data_dir, "access_log"))


def run_teacher_visit_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return teacher_visit_ranks(table(spark, data_dir, "access_log"))


def run_province_top_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    return province_top_courses(table(spark, data_dir, "access_log"),
                                table(spark, data_dir, "ip_ranges"))


def run_traffic_totals(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Write the totals and the rejected lines to new folders and return the totals as written."""
    out = work_dir(spark, "traffic-totals")
    write_traffic_totals(table(spark, data_dir, "traffic_lines"), f"{out}/totals", f"{out}/quarantine", strict)
    return read_traffic_totals(spark, f"{out}/totals")


def run_traffic_line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_line_profile(table(spark, data_dir, "traffic_lines"))


def run_traffic_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_by_province(table(spark, data_dir, "traffic_lines"),
                               table(spark, data_dir, "ip_ranges"))


def run_visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitor_sessions(table(spark, data_dir, "access_log"))


def run_visit_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    return visit_phones(table(spark, data_dir, "access_log"), table(spark, data_dir, "traffic_lines"))


def run_site_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_outages(table(spark, data_dir, "access_log"))
