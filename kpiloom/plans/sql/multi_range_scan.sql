-- multi_range_scan: all matching export sheets stacked by position under the last sheet's unique header.
WITH g AS (SELECT DISTINCT ON (sheet, row_no) * FROM sheet_cells WHERE sheet LIKE 'matching\_export\_%' ESCAPE '\'),
last_sheet AS (SELECT max(sheet) AS sheet FROM g),
hdr AS (
    SELECT CAST(generate_subscripts(cells, 1) AS INTEGER) AS col_no, unnest(cells) AS name
    FROM g WHERE row_no = 1 AND sheet = (SELECT sheet FROM last_sheet)
),
named AS (SELECT col_no, CASE WHEN name IS NULL OR trim(name) = '' THEN 'col_' || col_no ELSE name END AS base FROM hdr),
uniq AS (
    SELECT col_no, CASE WHEN row_number() OVER (PARTITION BY base ORDER BY col_no) > 1 THEN base || '_' || col_no
                        ELSE base END AS col_name
    FROM named
)
SELECT d.sheet, d.row_no, u.col_no, u.col_name, nullif(d.cells[u.col_no], '') AS value
FROM g d, uniq u WHERE d.row_no >= 2
