-- missing_kpis: (section, label) rows of a sheet's total block that a channel block lacks.
WITH rows AS (
    SELECT sheet, row_no, cells[1] AS block, nullif(cells[2], '') AS own, cells[3] AS label
    FROM (SELECT DISTINCT ON (sheet, row_no) * FROM sheet_cells)
    WHERE sheet LIKE 'productivity\_report\_%' ESCAPE '\' AND row_no >= 2
),
ctx AS (
    SELECT sheet, block, label,
           last_value(own IGNORE NULLS) OVER (PARTITION BY sheet, block ORDER BY row_no
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS section
    FROM rows
),
canonical AS (
    SELECT DISTINCT sheet, section, label FROM ctx WHERE block = 'total' AND section IS DISTINCT FROM 'headcount'
),
blocks AS (SELECT DISTINCT sheet, block FROM ctx WHERE block IS DISTINCT FROM 'total')
SELECT b.sheet, b.block, c.section, c.label
FROM blocks b JOIN canonical c USING (sheet)
WHERE NOT EXISTS (SELECT 1 FROM ctx x WHERE x.sheet = b.sheet AND x.block = b.block
                  AND x.section = c.section AND x.label = c.label)
