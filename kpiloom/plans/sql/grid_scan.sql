-- grid_scan: every exported grid with its header promoted to unique column names, one row per cell.
WITH g AS (SELECT DISTINCT ON (sheet, row_no) * FROM sheet_cells),
hdr AS (
    SELECT sheet, CAST(generate_subscripts(cells, 1) AS INTEGER) AS col_no, unnest(cells) AS name
    FROM g WHERE row_no = 1
),
named AS (
    SELECT sheet, col_no, CASE WHEN name IS NULL OR trim(name) = '' THEN 'col_' || col_no ELSE name END AS base FROM hdr
),
uniq AS (
    SELECT sheet, col_no,
           CASE WHEN row_number() OVER (PARTITION BY sheet, base ORDER BY col_no) > 1 THEN base || '_' || col_no
                ELSE base END AS col_name
    FROM named
)
SELECT d.sheet, d.row_no, u.col_no, u.col_name, nullif(d.cells[u.col_no], '') AS value
FROM g d JOIN uniq u ON u.sheet = d.sheet
WHERE d.row_no >= 2
