-- error_cell_scan: spreadsheet error values in formatted cells and matching reasons.
WITH cells AS (
    SELECT DISTINCT ON (sheet, row_no) sheet, row_no, cells FROM sheet_cells
),
flat AS (
    SELECT sheet, row_no, CAST(generate_subscripts(cells, 1) AS INTEGER) AS col_no, unnest(cells) AS value FROM cells
)
SELECT 'sheet_cells' AS source, sheet AS location, row_no, col_no, value FROM flat
WHERE value IN ('#REF!', '#N/A', '#VALUE!', '#DIV/0!', '#NAME?', '#NUM!', '#NULL!', '#ERROR!')
UNION ALL
SELECT 'matchings', CAST(matching_id AS VARCHAR), NULL, NULL, reason
FROM (SELECT DISTINCT ON (matching_id) * FROM matchings)
WHERE reason IN ('#REF!', '#N/A', '#VALUE!', '#DIV/0!', '#NAME?', '#NUM!', '#NULL!', '#ERROR!')
