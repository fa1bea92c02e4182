"""Exported spreadsheet grids.

A grid is stored as ``(sheet, row_no, cells, raw_cells, formulas)`` with one
array per row; row 1 is the header.  Scans return a long table ``(sheet,
row_no, col_no, col_name, value)`` so that sheets of any width share one
schema and nothing needs to be collected to learn the columns.

Header names are made unique: a blank name becomes ``col_<n>``, and a name
already used at an earlier position gets ``_<n>`` appended (``n`` is the
1-based position).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.functions.coerce import empty_to_null

RENDERS = {"formatted": "cells", "raw": "raw_cells", "formula": "formulas"}


def unique_rows(grid: DataFrame) -> DataFrame:
    """One stored row per (sheet, row_no); copies of a row are identical."""
    return grid.dropDuplicates(["sheet", "row_no"])


def header_names(grid: DataFrame, array_col: str = "cells") -> DataFrame:
    """``(sheet, col_no, col_name)`` of each sheet's header row, made unique."""
    header = unique_rows(grid).filter(F.col("row_no") == 1).select(
        "sheet", F.posexplode(F.col(array_col)).alias("pos", "name"))
    blank = F.col("name").isNull() | (F.trim(F.col("name")) == "")
    pos1 = F.col("pos") + 1
    named = header.select("sheet", pos1.alias("col_no"),
                          F.when(blank, F.concat(F.lit("col_"), pos1.cast("string")))
                          .otherwise(F.col("name")).alias("base"))
    first_use = Window.partitionBy("sheet", "base").orderBy("col_no")
    return named.select(
        "sheet", F.col("col_no").cast("int"),
        F.when(F.row_number().over(first_use) > 1,
               F.concat(F.col("base"), F.lit("_"), F.col("col_no").cast("string")))
        .otherwise(F.col("base")).alias("col_name"))


def _header_arrays(names: DataFrame) -> DataFrame:
    """One row per sheet with its ordered column names."""
    return names.groupBy("sheet").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("col_no", "col_name"))),
                    lambda s: s["col_name"]).alias("names"))


def _explode_cells(rows: DataFrame, names: Column, array_col: str) -> DataFrame:
    return rows.select(
        "sheet", "row_no",
        F.posexplode(names).alias("_pos", "col_name"),
        F.col(array_col).alias("_cells"),
    ).select(
        "sheet", "row_no", (F.col("_pos") + 1).cast("int").alias("col_no"), "col_name",
        empty_to_null(F.try_element_at(F.col("_cells"), F.col("_pos") + 1)).alias("value"))


def grid_scan(grid: DataFrame, render: str = "formatted") -> DataFrame:
    """Every data row of every sheet, one row per header position.

    The header row of a sheet is read in the same render as its data.  Each
    sheet's names (one short row per sheet) are joined to the data rows on
    the sheet name.
    """
    array_col = RENDERS[render]
    headers = _header_arrays(header_names(grid, array_col))
    rows = unique_rows(grid).filter(F.col("row_no") >= 2).join(headers, "sheet", "inner")
    return _explode_cells(rows, F.col("names"), array_col)


def multi_range_scan(grid: DataFrame, sheet_prefix: str, render: str = "formatted") -> DataFrame:
    """Stack the data rows of all sheets named ``sheet_prefix*`` under the last sheet's header.

    Sheets are ordered by name; the last one's header (made unique) names the
    columns and fixes the width, so shorter rows get nulls and longer rows
    are cut.  Duplicate rows are kept.
    """
    array_col = RENDERS[render]
    ranges = unique_rows(grid).filter(F.col("sheet").startswith(sheet_prefix))
    last = ranges.select(F.max("sheet")).scalar()
    names = _header_arrays(header_names(ranges.filter(F.col("sheet") == last), array_col))
    rows = ranges.filter(F.col("row_no") >= 2)
    return _explode_cells(rows, names.select("names").scalar(), array_col)
