import datetime as dt

from kpiloom.functions.coerce import entered_number, parse_datetime, serial_to_datetime
from kpiloom.plans import sheets
from kpiloom.sources import grid

SCHEMA = "sheet string, row_no long, cells array<string>, raw_cells array<string>, formulas array<string>"


def _grid(spark, rows):
    return spark.createDataFrame([(s, r, c, c, None) for s, r, c in rows], SCHEMA)


def test_grid_scan_header_names_padding_and_order(spark):
    rows = [
        ("a", 3, ["3", "y", "z", "extra"]),       # stored out of order, longer than the header
        ("a", 1, ["id", "", "id"]),               # blank and repeated header names
        ("a", 2, ["2"]),                          # short row
        ("b", 1, ["only", "header"]),             # header only: no rows
    ]
    got = grid.grid_scan(_grid(spark, rows)).orderBy("row_no", "col_no").collect()
    assert [(r.row_no, r.col_no, r.col_name, r.value) for r in got] == [
        (2, 1, "id", "2"), (2, 2, "col_2", None), (2, 3, "id_3", None),
        (3, 1, "id", "3"), (3, 2, "col_2", "y"), (3, 3, "id_3", "z")]


def test_multi_range_scan_uses_last_header_and_keeps_duplicates(spark):
    rows = [
        ("matching_export_1", 1, ["a", "b"]), ("matching_export_1", 2, ["1", "2"]),
        ("matching_export_2", 1, ["c", "d"]), ("matching_export_2", 2, ["1", "2"]),
        ("matching_export_2", 3, ["", "x", "cut"]),
    ]
    got = grid.multi_range_scan(_grid(spark, rows), "matching_export_").orderBy("sheet", "row_no", "col_no")
    assert [(r.sheet[-1], r.row_no, r.col_name, r.value) for r in got.collect()] == [
        ("1", 2, "c", "1"), ("1", 2, "d", "2"), ("2", 2, "c", "1"), ("2", 2, "d", "2"),
        ("2", 3, "c", None), ("2", 3, "d", "x")]


def test_datetime_formats_are_tried_on_every_row(spark):
    texts = ["2026/07/31 11:07", "2026-07-31", "x", None, "10/2/2026", " 2026/07/31 ", "2026-02-30", "TBD"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_datetime("t").alias("p")).collect()]
    assert got == [dt.datetime(2026, 7, 31, 11, 7), dt.datetime(2026, 7, 31), None, None,
                   dt.datetime(2026, 10, 2), dt.datetime(2026, 7, 31), None, None]
    # the same text parses the same way whatever rows come before it
    reversed_df = spark.createDataFrame([(t,) for t in reversed(texts)], "t string")
    assert [r.p for r in reversed_df.select(parse_datetime("t").alias("p")).collect()] == list(reversed(got))


def test_serial_dates(spark):
    df = spark.createDataFrame([("46234.46319444444",), ("45931.00000000000",), ("x",), ("",), (None,)], "s string")
    got = [r.p for r in df.select(serial_to_datetime("s").alias("p")).collect()]
    assert got == [dt.datetime(2026, 7, 31, 11, 7), dt.datetime(2025, 10, 1), None, None, None]


def test_entered_numbers(spark):
    texts = ["1,234", "0.25", "9.6%", "-", "", "#REF!", "12,34", " 7 ", None, "1,234.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(entered_number("t").alias("v")).collect()]
    assert got[:2] == [1234.0, 0.25] and abs(got[2] - 0.096) < 1e-12
    assert got[3:] == [None, None, None, None, 7.0, None, 1234.5]


def test_error_scan_ignores_tags(spark):
    rows = [("matching_export_1", 1, ["h1", "h2"]), ("matching_export_1", 2, ["#REF!", "#response_approved#"]),
            ("matching_export_1", 3, ["#N/A", "#auto_approved#"])]
    cells = _grid(spark, rows)
    # made-up matchings, one exported twice
    matchings = spark.createDataFrame([(1, "#REF!"), (1, "#REF!"), (2, "#response_approved#"), (3, None)],
                                      "matching_id long, reason string")
    got = sorted((r.source, r.location, r.row_no, r.col_no, r.value)
                 for r in sheets.error_cell_scan_of(cells, matchings).collect())
    assert got == [("matchings", "1", None, None, "#REF!"),
                   ("sheet_cells", "matching_export_1", 2, 1, "#REF!"),
                   ("sheet_cells", "matching_export_1", 3, 1, "#N/A")]


def test_section_context_and_missing_kpis(spark):
    p = "productivity_report_1"
    rows = [
        (p, 1, ["block", "section", "label", "Q1"]),
        (p, 2, ["total", "headcount", "headcount", "5"]),
        (p, 3, ["total", "deals", "count", "4"]),
        (p, 4, ["total", "", "new", "3"]),
        (p, 7, ["other", "deals", "count", "1"]),
        (p, 6, ["other", "", "new", "#REF!"]),   # stored before its section row
        (p, 5, ["web", "", "new", "1"]),          # section never named in this block
    ]
    cells = _grid(spark, rows)
    ctx = {r.row_no: (r.section, r.qualified) for r in sheets.section_context_of(cells).collect()}
    assert ctx[4] == ("deals", "deals/new")
    assert ctx[6] == (None, None) and ctx[5] == (None, None)
    missing = sorted(tuple(r) for r in sheets.missing_kpis_of(cells).collect())
    assert missing == [(p, "other", "deals", "new"), (p, "web", "deals", "count"), (p, "web", "deals", "new")]
    shape = {r.block: (r.rows, r.expected, r.missing, r.error_cells, r.ok)
             for r in sheets.report_shape_check_of(cells).collect()}
    assert shape == {"total": (3, 3, 0, 0, True), "other": (2, 2, 1, 1, False), "web": (1, 2, 2, 0, False)}


def test_matching_ingest_latest_sheet_wins_and_quarantine(spark):
    header = ["matching_id", "request_date", "reason", "ownership", "matcher", "candidate_agent"]
    rows = [
        ("matching_export_1", 1, header, header),
        ("matching_export_1", 2, ["10", "2026/07/31 11:07", "", "self", "1001", "1002"],
         ["10", "46234.46319444444", "", "self", "1001", "1002"]),
        ("matching_export_2", 1, header, header),
        ("matching_export_2", 5, ["10", "2026-08-01", "#expired#", "other"], ["10", "46235", "#expired#", "other"]),
        ("matching_export_2", 6, ["x", "2026-08-01"], ["x", "46235"]),
        ("matching_export_2", 7, ["11", "TBD", "", "self"], ["11", "TBD", "", "self"]),
    ]
    cells = spark.createDataFrame([(s, r, c, raw, None) for s, r, c, raw in rows], SCHEMA)
    typed = sheets.typed_matching_rows(cells)
    got = [tuple(r) for r in sheets.matching_table(typed).collect()]
    assert got == [(10, dt.datetime(2026, 8, 1), "#expired#", "other", None, None)]
    quarantined = sorted((r.sheet, r.row_no) for r in sheets.quarantined_matching_rows(typed).collect())
    assert quarantined == [("matching_export_2", 6), ("matching_export_2", 7)]


def test_grid_scan_reads_the_chosen_render(spark):
    rows = [("r", 1, ["h", "v"], ["h", "v"], ["h", "v"]),
            ("r", 2, ["a", "1,234"], ["a", "1234"], ["a", "=SUM(B3:B9)"]),
            ("e", 1, ["h"], ["h"], None), ("e", 2, ["x"], ["x"], None)]
    cells = spark.createDataFrame(rows, SCHEMA)
    values = {render: {(r.sheet, r.row_no, r.col_no): r.value for r in grid.grid_scan(cells, render).collect()}
              for render in ("formatted", "raw", "formula")}
    assert values["formatted"][("r", 2, 2)] == "1,234"
    assert values["raw"][("r", 2, 2)] == "1234"
    assert values["formula"][("r", 2, 2)] == "=SUM(B3:B9)"
    # a sheet exported without formulas has no formula grid
    assert ("e", 2, 1) in values["formatted"] and ("e", 2, 1) not in values["formula"]
