-- section_context: report rows with the section carried down from its first row.
WITH rows AS (
    SELECT sheet, row_no, cells[1] AS block, nullif(cells[2], '') AS own, cells[3] AS label
    FROM (SELECT DISTINCT ON (sheet, row_no) * FROM sheet_cells)
    WHERE sheet LIKE 'productivity\_report\_%' ESCAPE '\' AND row_no >= 2
),
ctx AS (
    SELECT sheet, row_no, block,
           last_value(own IGNORE NULLS) OVER (PARTITION BY sheet, block ORDER BY row_no
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS section,
           label
    FROM rows
)
SELECT sheet, row_no, block, section, label, section || '/' || label AS qualified FROM ctx
