"""A sparse, versioned wide-column table kept as a long DataFrame of cells.

The input is a mutation log ``row_key, family, qualifier, version, kind, value``
with ``kind`` either ``Put`` or ``Delete``. A cell is (row_key, family,
qualifier). Resolution rules:

* repeated log rows count once;
* puts of one cell with equal version are one version holding the greatest
  value (binary string order);
* deletes apply in ascending version; each removes the newest remaining put
  strictly older than itself, and a delete that finds none does nothing;
* a cell's current value is its newest remaining version.

The delete rule is bracket matching: walk a cell's events in version order
(a delete before a put of equal version), a put pushes, a delete pops the
newest pushed put. With ``+1`` for a put and ``-1`` for a delete, the stack
height after event i is ``h_i = S_i - min(0, min_{j<=i} S_j)`` (S the running
sum; unmatched deletes are absorbed by the running minimum), and the put at i
survives exactly when the height never drops below ``h_i`` afterwards.

A cell may hold a large share of the log, so its history is cut into periods,
which many tasks resolve. For the others a period comes down to two numbers, its
sum and the lowest sum within it: from these follow the height at which it begins
and the lowest height after it. Sums and minima are window aggregates, with no
per-cell Python.

All reads below start from :func:`current_cells`, and Catalyst pushes filters
on ``row_key`` below the windows into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import code_points, strip_ws
from tessera.operators.ranking import top_n_per_group
from tessera.session import work_dir
from tessera.sources.parts import read_parts, touched, write_parts
from tessera.sources.tables import table

CELL = ["row_key", "family", "qualifier"]
OUT = ["row_key", "family", "qualifier", "version", "value"]
PERIOD_MS = 86_400_000


def remaining_puts(log: DataFrame, period: int = PERIOD_MS) -> DataFrame:
    """Every put version that survives the deletes: ``row_key, family, qualifier, version, value``.

    ``period`` is the span of versions that one task resolves of one cell. Cell keys are never null.
    """
    put, delete = F.col("kind") == "Put", F.col("kind") == "Delete"
    part = [*CELL, "_period"]
    # Never null, so that the join below checks nothing on one side alone and Spark shuffles the log once for both.
    start = F.coalesce(F.col("version") - F.pmod("version", F.lit(period)), F.lit(0))
    versions = (log.where(put | delete).select(*CELL, start.alias("_period"), "version", "kind", "value").repartition(*part)
                .groupBy(*part, "version").agg(F.max(F.when(put, F.struct("value"))).alias("_put"), F.bool_or(delete).alias("_deleted")))
    # Deletes come before puts of the same version: they only remove older puts.
    steps = F.filter(F.array(F.when(F.col("_deleted"), -1), F.when(F.col("_put").isNotNull(), 1)), lambda x: x.isNotNull())
    order = Window.partitionBy(*part).orderBy("version", "_step")
    upto, after = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(0, Window.unboundedFollowing)
    events = (versions.select(*part, "version", "_put.value", F.explode(steps).alias("_step"))
              .withColumn("_sum", F.sum("_step").over(upto)).withColumn("_lowest", F.min("_sum").over(upto)))

    in_cell = Window.partitionBy(*CELL).orderBy("_period")
    before, later = in_cell.rowsBetween(Window.unboundedPreceding, -1), in_cell.rowsBetween(1, Window.unboundedFollowing)
    height = F.greatest(F.lit(0), F.col("_base") - F.col("_floor") + F.col("_low"))
    periods = (events.groupBy(*part).agg(F.sum("_step").alias("_total"), F.min("_lowest").alias("_low"))
               .withColumn("_base", F.coalesce(F.sum("_total").over(before), F.lit(0)))
               .withColumn("_floor", F.least(F.lit(0), F.min(F.col("_base") + F.col("_low")).over(before)))
               .select(*part, "_base", "_floor", F.min(height).over(later).alias("_low_later")))

    floor = F.least("_floor", F.col("_base") + F.col("_lowest"))
    heights = (events.join(periods, part).withColumn("_height", F.col("_base") + F.col("_sum") - floor)
               .withColumn("_low_after", F.least(F.min("_height").over(after), "_low_later")))
    return heights.where((F.col("_step") == 1) & (F.col("_low_after") >= F.col("_height"))).select(*OUT)


def current_cells(log: DataFrame) -> DataFrame:
    """The newest remaining version of every cell."""
    newest = top_n_per_group(remaining_puts(log), CELL, [F.col("version").desc()], 1)
    return newest.select(*OUT)


def upsert(log: DataFrame, max_versions: int = 3) -> DataFrame:
    """The versioned store: the ``max_versions`` newest remaining versions of each cell."""
    kept = top_n_per_group(remaining_puts(log), CELL, [F.col("version").desc()], max_versions)
    return kept.select(*OUT)


def changes_since(log: DataFrame, since: int) -> DataFrame:
    """Cells that differ between the log before version ``since`` and the whole log, with both values."""
    old = current_cells(log.where(F.col("version") < since)).select(*CELL, F.col("value").alias("old_value"), F.lit(True).alias("_old"))
    new = current_cells(log).select(*CELL, F.col("value").alias("new_value"), F.lit(True).alias("_new"))
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(~F.col("old_value").eqNullSafe(F.col("new_value")), "changed"))
    return (old.join(new, CELL, "full").withColumn("change", change).where(F.col("change").isNotNull())
            .select(*CELL, "change", "old_value", "new_value"))



LOG_SCHEMA = "row_key string, family string, qualifier string, version long, kind string, value string"
STORE_SCHEMA = "row_key string, family string, qualifier string, version long, value string"


def merge_log(log: DataFrame, path: str, max_versions: int = 3) -> DataFrame:
    """Merge further log rows into the versioned store at ``path``, and return the store.

    Only the parts that hold a row key of ``log`` are rewritten. A late delete may bring back a version that the store
    has dropped, so the store keeps its log beside it. The result is the same as that of the whole log at once,
    in whatever order and however often its rows arrive.
    """
    spark = log.sparkSession
    new = log.select(*CELL, "version", "kind", "value")
    parts = touched(new, "row_key")
    if parts:
        whole = read_parts(spark, f"{path}/log", LOG_SCHEMA, parts).unionByName(new).distinct()
        write_parts(whole, f"{path}/log", parts, "row_key", CELL)
        kept = upsert(read_parts(spark, f"{path}/log", LOG_SCHEMA, parts), max_versions)
        write_parts(kept, f"{path}/cells", parts, "row_key", CELL)
    return read_parts(spark, f"{path}/cells", STORE_SCHEMA)


def write_sorted(cells: DataFrame, path: str) -> None:
    """Write cells as Parquet sorted by row key, so key ranges prune by file statistics."""
    cells.orderBy(*CELL, F.col("version").desc()).write.mode("errorifexists").parquet(path)


def keep_families(cells: DataFrame, families: Sequence[str]) -> DataFrame:
    """Cells of the listed families only; cells of dropped families vanish."""
    return cells.where(F.col("family").isin(list(families)))


def get_rows(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All cells of the given row keys."""
    return cells.where(F.col("row_key").isin(list(keys)))


def _column_is(col: str) -> Column:
    family, qualifier = col.split(":", 1)
    return (F.col("family") == family) & (F.col("qualifier") == qualifier)


def scan(cells: DataFrame, start: str | None = None, stop: str | None = None,
         columns: Sequence[str] | None = None) -> DataFrame:
    """Cells with ``start <= row_key < stop`` whose ``family:qualifier`` is in ``columns``."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_key") >= start)
    if stop is not None:
        cond = cond & (F.col("row_key") < stop)
    if columns:
        cond = cond & F.concat_ws(":", "family", "qualifier").isin(list(columns))
    return cells.where(cond).select("row_key", "family", "qualifier", "value")


def as_integer(value: Column) -> Column:
    """A trimmed base-10 integer, or NULL for anything else ('n/a', '', '1.5')."""
    t = strip_ws(value)
    return F.when(t.rlike("^[+-]?[0-9]+\\z"), t.try_cast("bigint"))


_OPS = {
    "<": lambda a, b: a < b, "<=": lambda a, b: a <= b, "=": lambda a, b: a == b,
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, ">=": lambda a, b: a >= b,
    ">": lambda a, b: a > b,
}


def _satisfies(op: str, value) -> Column:
    """Does the cell's value pass ``op value``? Integers compare numerically, text exactly."""
    if isinstance(value, bool) or not isinstance(value, int):
        return F.coalesce(_OPS[op](F.col("value"), F.lit(value)), F.lit(False))
    return F.coalesce(_OPS[op](as_integer(F.col("value")), F.lit(value)), F.lit(False))


def filter_rows(cells: DataFrame, filters: Sequence[tuple[str, str, object]],
                mode: str = "all", keep_missing: bool = True) -> DataFrame:
    """Whole rows passing column filters ``(family:qualifier, op, value)``.

    A row passes one filter when it has that column and the value satisfies
    it, or when it lacks the column and ``keep_missing`` is true. ``mode``
    'all' needs every filter, 'any' at least one. The flags are window
    aggregates over the row's cells, so the cells are resolved once.
    """
    row = Window.partitionBy("row_key")
    flags = {}
    for i, (col, op, value) in enumerate(filters):
        in_col = _column_is(col)
        flags[f"_has{i}"] = F.bool_or(in_col).over(row)
        flags[f"_ok{i}"] = F.bool_or(in_col & _satisfies(op, value)).over(row)
    passes = []
    for i in range(len(filters)):
        missing = ~F.col(f"_has{i}")
        passes.append(F.col(f"_ok{i}") | (missing & F.lit(keep_missing)))
    combined = passes[0]
    for p in passes[1:]:
        combined = (combined & p) if mode == "all" else (combined | p)
    return cells.withColumns(flags).where(combined).select(*OUT)


def value_filter(cells: DataFrame, column: str = "info:age", op: str = ">", value=18,
                 keep_missing: bool = True) -> DataFrame:
    """Whole rows whose ``column`` passes ``op value``; rows lacking it pass if ``keep_missing``."""
    return filter_rows(cells, [(column, op, value)], "all", keep_missing)


def prefix_filter(cells: DataFrame, *prefixes: str) -> DataFrame:
    """Cells whose qualifier starts with any of the prefixes (case-sensitive)."""
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.col("qualifier").startswith(p)
    return cells.where(cond)


def key_regex(cells: DataFrame, pattern: str) -> DataFrame:
    """All cells of rows whose key contains a match of ``pattern``."""
    return cells.where(F.col("row_key").rlike(pattern))


# Typed wide view of the known columns: (output name, family, qualifier, integer?).
WIDE_COLUMNS = [
    ("name", "info", "name", False), ("age", "info", "age", True),
    ("gender", "info", "gender", False), ("city", "info", "city", False),
    ("math", "score", "math", True), ("english", "score", "english", True),
    ("chinese", "score", "chinese", True),
]


def to_rows(cells: DataFrame, columns=WIDE_COLUMNS) -> DataFrame:
    """One typed wide row per row key; an absent cell or a non-integer number is NULL.

    A conditional aggregate per output column is a pivot over known values
    done in a single pass.
    """
    aggs = []
    for name, family, qualifier, numeric in columns:
        picked = F.max(F.when((F.col("family") == family) & (F.col("qualifier") == qualifier),
                              F.col("value")))
        aggs.append((as_integer(picked).try_cast("int") if numeric else picked).alias(name))
    return cells.groupBy("row_key").agg(*aggs)


def page(cells: DataFrame, page_no: int | None = None, size: int = 5,
         after: str | None = None) -> DataFrame:
    """All cells of one page of rows in key order.

    Pages count rows, not cells; ``page_no <= 1`` is the first page. With
    ``after`` the page is the first ``size`` keys greater than ``after``. The
    key list is cut with a top-k sort, so at most ``page_no * size`` keys are
    kept per task, and the chosen keys (at most ``size``) are broadcast.
    """
    keys = cells.select("row_key").distinct()
    if after is not None:
        chosen = keys.where(F.col("row_key") > after).orderBy("row_key").limit(size)
    else:
        skip = max(0, ((page_no or 1) - 1) * size)
        chosen = keys.orderBy("row_key").limit(skip + size).offset(skip)
    return cells.join(F.broadcast(chosen), "row_key", "left_semi").select(*OUT)


def coordinate_char_count(cells: DataFrame) -> DataFrame:
    """``ch, n`` over the texts ``row_key/family:qualifier`` of the cells."""
    text = F.concat(F.col("row_key"), F.lit("/"), F.col("family"), F.lit(":"), F.col("qualifier"))
    return (cells.select(F.explode(code_points(text)).alias("ch"))
            .groupBy("ch").agg(F.count(F.lit(1)).alias("n")))


def bulk_load(records: DataFrame, key: str, fields: Sequence[str], family: str = "info",
              version: int = 0) -> DataFrame:
    """Cells from distinct flat records: one cell per non-NULL field, row key as text."""
    distinct = records.select(key, *fields).distinct()
    as_text = distinct.select(F.col(key).cast("string").alias("row_key"),
                              *[F.col(f).cast("string").alias(f) for f in fields])
    long = as_text.unpivot("row_key", list(fields), "qualifier", "value")
    return (long.where(F.col("value").isNotNull())
            .select("row_key", F.lit(family).alias("family"), "qualifier",
                    F.lit(version).cast("bigint").alias("version"), "value"))


# ------------------------------------------------------ jobs over a folder


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_cells(table(spark, data_dir, "cells"))


def run_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current(spark, data_dir)


def _written(cells: DataFrame, name: str) -> DataFrame:
    """Write cells as a sorted table in a new folder and return them as written."""
    path = work_dir(cells.sparkSession, name)
    write_sorted(cells, path)
    return cells.sparkSession.read.schema(cells.schema).parquet(path)


def run_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(upsert(table(spark, data_dir, "cells")), "cells-store")


def run_store_merge(spark: SparkSession, data_dir: str, since: int = 1773619200000) -> DataFrame:
    """Build the store from the log before version ``since``, then merge what was written later."""
    log, path = table(spark, data_dir, "cells"), work_dir(spark, "cells-store")
    merge_log(log.where(F.col("version") < since), path)
    return merge_log(log.where(F.col("version") >= since), path)


def run_keep_families(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_families(_current(spark, data_dir), ["info", "score"])


def run_get(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_rows(_current(spark, data_dir), ["rk0000000003", "rk0000000007"])


def run_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan(_current(spark, data_dir), "rk0000000002", "rk0000000009",
                ["info:name", "info:age"])


def run_value_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_filter(_current(spark, data_dir), "info:age", ">", 18, True)


def run_prefix_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return prefix_filter(_current(spark, data_dir), "ma", "ch")


def run_key_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_regex(_current(spark, data_dir), "7$")


def run_filter_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_rows(_current(spark, data_dir),
                       [("info:gender", "=", "F"), ("info:age", ">=", 18)], "all")


def run_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_rows(_current(spark, data_dir))


def run_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return page(_current(spark, data_dir), page_no=2, size=5)


def run_char_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return coordinate_char_count(_current(spark, data_dir))


def run_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = bulk_load(table(spark, data_dir, "raters"), "user_id",
                      ["gender", "age", "occupation", "zipcode"], "info", 0)
    return _written(cells, "cells-bulk-load")


def run_changes_since(spark: SparkSession, data_dir: str, since: int = 1773619200000) -> DataFrame:
    return changes_since(table(spark, data_dir, "cells"), since)
