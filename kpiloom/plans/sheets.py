"""Jobs over exported spreadsheet grids.

Matching exports are typed into a matching table (with a quarantine for
rows that cannot be typed); productivity-report exports are checked for
shape, missing KPI rows and error cells, and their values typed as numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.functions.coerce import cell, entered_number, long_id, parse_datetime, serial_to_datetime
from kpiloom.functions.criteria import ERROR_VALUES, TOTAL_BLOCK
from kpiloom.sources import grid as grids
from kpiloom.sources.tables import Tables

MATCHING_PREFIX = "matching_export_"
REPORT_PREFIX = "productivity_report_"
HEADCOUNT_SECTION = "headcount"


def _data_rows(sheet_cells: DataFrame, prefix: str) -> DataFrame:
    return grids.unique_rows(sheet_cells).filter(
        F.col("sheet").startswith(prefix) & (F.col("row_no") >= 2))


# --------------------------------------------------------------------------- generic scans

def grid_scan(spark: SparkSession, source_dir: str, render: str = "formatted") -> DataFrame:
    """Every exported grid, header promoted to column names, one row per cell."""
    return grids.grid_scan(Tables(spark, source_dir).sheet_cells, render)


def multi_range_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """All matching export sheets stacked by position under the last sheet's header."""
    return grids.multi_range_scan(Tables(spark, source_dir).sheet_cells, MATCHING_PREFIX)


# --------------------------------------------------------------------------- typing cells

def coerce_datetime_of(sheet_cells: DataFrame) -> DataFrame:
    rows = _data_rows(sheet_cells, MATCHING_PREFIX)
    text = F.try_element_at("cells", F.lit(2))
    return rows.select("sheet", "row_no", text.alias("text"), parse_datetime(text).alias("parsed_at"))


def coerce_datetime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Request-date text of matching exports parsed with every accepted format."""
    return coerce_datetime_of(Tables(spark, source_dir).sheet_cells)


def serial_datetime_of(sheet_cells: DataFrame) -> DataFrame:
    rows = _data_rows(sheet_cells, MATCHING_PREFIX)
    text = F.try_element_at("raw_cells", F.lit(2))
    return rows.select("sheet", "row_no", text.alias("serial_text"), serial_to_datetime(text).alias("parsed_at"))


def serial_datetime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw day-serial request dates of matching exports as timestamps."""
    return serial_datetime_of(Tables(spark, source_dir).sheet_cells)


def coerce_entered_of(sheet_cells: DataFrame) -> DataFrame:
    """Period cells (positions 4..header width) of report exports typed as numbers."""
    header = grids.unique_rows(sheet_cells).filter(
        F.col("sheet").startswith(REPORT_PREFIX) & (F.col("row_no") == 1))
    periods = header.select("sheet", F.posexplode("cells").alias("_pos", "period")).filter(
        F.col("_pos") >= 3).select("sheet", (F.col("_pos") + 1).alias("_col"), "period")
    rows = _data_rows(sheet_cells, REPORT_PREFIX).join(periods, "sheet")
    text = F.try_element_at("cells", F.col("_col").cast("int"))
    return rows.select(
        "sheet", "row_no", F.try_element_at("cells", F.lit(1)).alias("block"),
        F.try_element_at("cells", F.lit(3)).alias("label"), "period", text.alias("text"),
        entered_number(text).alias("value"))


def coerce_entered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Formatted report values typed as a user-entered cell would be read."""
    return coerce_entered_of(Tables(spark, source_dir).sheet_cells)


# --------------------------------------------------------------------------- error cells

def error_cell_scan_of(sheet_cells: DataFrame, matchings: DataFrame) -> DataFrame:
    """Spreadsheet error values in every formatted cell and in matching reasons."""
    cells = grids.unique_rows(sheet_cells).select(
        "sheet", "row_no", F.posexplode("cells").alias("_pos", "value"))
    in_grid = cells.filter(F.col("value").isin(list(ERROR_VALUES))).select(
        F.lit("sheet_cells").alias("source"), F.col("sheet").alias("location"), "row_no",
        (F.col("_pos") + 1).cast("int").alias("col_no"), "value")
    in_reason = (
        matchings.select("matching_id", "reason").filter(F.col("reason").isin(list(ERROR_VALUES)))
        .dropDuplicates(["matching_id"])
        .select(F.lit("matchings").alias("source"), F.col("matching_id").cast("string").alias("location"),
                F.lit(None).cast("long").alias("row_no"), F.lit(None).cast("int").alias("col_no"),
                F.col("reason").alias("value"))
    )
    return in_grid.unionByName(in_reason)


def error_cell_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error values such as '#REF!' in exported grids and matching reasons."""
    t = Tables(spark, source_dir)
    return error_cell_scan_of(t.sheet_cells, t.matchings)


# --------------------------------------------------------------------------- report structure

def section_context_of(sheet_cells: DataFrame) -> DataFrame:
    """Each report row with its section, carried down from the section's first row.

    The carry-down is a running ``last(..., ignorenulls)`` window partitioned
    by sheet and block, ordered by row number (not storage order).
    """
    rows = _data_rows(sheet_cells, REPORT_PREFIX).select(
        "sheet", "row_no", F.try_element_at("cells", F.lit(1)).alias("block"),
        F.try_element_at("cells", F.lit(2)).alias("_own"),
        F.try_element_at("cells", F.lit(3)).alias("label"))
    own = F.when(F.col("_own") != "", F.col("_own"))
    w = Window.partitionBy("sheet", "block").orderBy("row_no").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        "sheet", "row_no", "block", F.last(own, ignorenulls=True).over(w).alias("section"), "label"
    ).withColumn("qualified", F.concat(F.col("section"), F.lit("/"), F.col("label")))


def section_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report rows with their resolved section and section/label name."""
    return section_context_of(Tables(spark, source_dir).sheet_cells)


def missing_kpis_of(sheet_cells: DataFrame) -> DataFrame:
    """KPI rows (section, label) of the total block that a channel block lacks.

    The candidate set per sheet is its channel blocks times the total block's
    KPI rows - bounded by the report layout (at most a few dozen KPI rows per
    block), not by the volume of any fact table.
    """
    ctx = section_context_of(sheet_cells)
    canonical = (ctx.filter((F.col("block") == TOTAL_BLOCK)
                            & ~F.col("section").eqNullSafe(F.lit(HEADCOUNT_SECTION)))
                 .select("sheet", "section", "label").distinct())
    blocks = ctx.filter(~F.col("block").eqNullSafe(F.lit(TOTAL_BLOCK))).select("sheet", "block").distinct()
    cols = ("sheet", "block", "section", "label")
    present = ctx.filter(F.col("section").isNotNull()).select(*[F.col(c).alias(f"_{c}") for c in cols])
    expected = blocks.join(canonical, "sheet")
    cond = [expected[c] == present[f"_{c}"] for c in cols]
    return expected.join(present, cond, "left_anti").select(*cols)


def missing_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The KPI rows that each channel block of an exported report lacks against its total block."""
    return missing_kpis_of(Tables(spark, source_dir).sheet_cells)


def report_shape_check_of(sheet_cells: DataFrame) -> DataFrame:
    """Per sheet and block: rows, expected rows, missing KPI rows, error cells, ok."""
    ctx = section_context_of(sheet_cells)
    errors = _data_rows(sheet_cells, REPORT_PREFIX).select(
        "sheet", F.try_element_at("cells", F.lit(1)).alias("block"),
        F.size(F.filter("cells", lambda v: v.isin(list(ERROR_VALUES)))).alias("_errors"))
    per_block = errors.groupBy("sheet", "block").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("_errors").cast("long").alias("error_cells"))
    total = ctx.filter(F.col("block") == TOTAL_BLOCK).groupBy("sheet").agg(
        F.count(F.lit(1)).alias("_total_rows"),
        F.count_if(~F.col("section").eqNullSafe(F.lit(HEADCOUNT_SECTION))).alias("_total_kpi_rows"))
    missing = missing_kpis_of(sheet_cells).groupBy("sheet", "block").agg(F.count(F.lit(1)).alias("missing"))
    out = (per_block.join(total, "sheet", "left").join(missing, ["sheet", "block"], "left")
           .withColumn("missing", F.coalesce("missing", F.lit(0)).cast("long"))
           .withColumn("expected", F.when(F.col("block") == TOTAL_BLOCK, F.col("_total_rows"))
                       .otherwise(F.coalesce("_total_kpi_rows", F.lit(0))).cast("long")))
    return out.select(
        "sheet", "block", "rows", "expected", "missing", "error_cells",
        ((F.col("rows") == F.col("expected")) & (F.col("missing") == 0) & (F.col("error_cells") == 0))
        .alias("ok"))


def report_shape_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shape check of every block of the exported productivity reports."""
    return report_shape_check_of(Tables(spark, source_dir).sheet_cells)


# --------------------------------------------------------------------------- matching ingest

MATCHING_COLUMNS = ("matching_id", "requested_at", "reason", "ownership", "matcher_id", "candidate_agent_id")


def typed_matching_rows(sheet_cells: DataFrame) -> DataFrame:
    """Every matching export data row typed by position, with its sheet and row."""
    rows = _data_rows(sheet_cells, MATCHING_PREFIX)
    serial = serial_to_datetime(F.try_element_at("raw_cells", F.lit(2)))
    return rows.select(
        "sheet", "row_no",
        long_id(cell("cells", 1)).alias("matching_id"),
        F.coalesce(serial, parse_datetime(cell("cells", 2))).alias("requested_at"),
        cell("cells", 3).alias("reason"), cell("cells", 4).alias("ownership"),
        long_id(cell("cells", 5)).alias("matcher_id"), long_id(cell("cells", 6)).alias("candidate_agent_id"))


def quarantined_matching_rows(typed: DataFrame) -> DataFrame:
    """Rows that cannot be typed, with the reason."""
    reason = (F.when(F.col("matching_id").isNull(), "matching_id not an integer")
              .otherwise("request date not a date"))
    return typed.filter(F.col("matching_id").isNull() | F.col("requested_at").isNull()).select(
        "sheet", "row_no", reason.alias("reason"))


def matching_table(typed: DataFrame) -> DataFrame:
    """One row per matching_id: the row of the greatest sheet name, then greatest row_no."""
    good = typed.filter(F.col("matching_id").isNotNull() & F.col("requested_at").isNotNull())
    latest = F.max(F.struct("sheet", "row_no", *MATCHING_COLUMNS[1:])).alias("_m")
    return good.groupBy("matching_id").agg(latest).select(
        "matching_id", *[F.col(f"_m.{c}").alias(c) for c in MATCHING_COLUMNS[1:]])


def matching_sheet_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed matching table from the matching export sheets (untypable rows left out)."""
    return matching_table(typed_matching_rows(Tables(spark, source_dir).sheet_cells))
