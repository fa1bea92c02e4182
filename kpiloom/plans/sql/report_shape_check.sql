-- report_shape_check: per sheet and block, rows against expected, missing KPI rows and error cells.
WITH g AS (
    SELECT DISTINCT ON (sheet, row_no) * FROM sheet_cells
    WHERE sheet LIKE 'productivity\_report\_%' ESCAPE '\' AND row_no >= 2
),
rows AS (SELECT sheet, row_no, cells[1] AS block, nullif(cells[2], '') AS own, cells[3] AS label, cells FROM g),
ctx AS (
    SELECT sheet, block, label, cells,
           last_value(own IGNORE NULLS) OVER (PARTITION BY sheet, block ORDER BY row_no
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS section
    FROM rows
),
canonical AS (SELECT DISTINCT sheet, section, label FROM ctx WHERE block = 'total' AND section IS DISTINCT FROM 'headcount'),
blocks AS (SELECT DISTINCT sheet, block FROM ctx),
missing AS (
    SELECT b.sheet, b.block, count(*) AS missing
    FROM blocks b JOIN canonical c USING (sheet)
    WHERE b.block IS DISTINCT FROM 'total'
      AND NOT EXISTS (SELECT 1 FROM ctx x WHERE x.sheet = b.sheet AND x.block = b.block
                      AND x.section = c.section AND x.label = c.label)
    GROUP BY ALL
),
per_block AS (
    SELECT sheet, block, count(*) AS rows,
           sum(len(list_filter(cells, lambda v: v IN ('#REF!', '#N/A', '#VALUE!', '#DIV/0!', '#NAME?', '#NUM!', '#NULL!', '#ERROR!')))) AS error_cells
    FROM ctx GROUP BY ALL
),
total AS (
    SELECT sheet, count(*) AS total_rows, count(*) FILTER (WHERE section IS DISTINCT FROM 'headcount') AS kpi_rows
    FROM ctx WHERE block = 'total' GROUP BY sheet
)
SELECT p.sheet, p.block, CAST(p.rows AS BIGINT) AS rows,
       CAST(CASE WHEN p.block = 'total' THEN t.total_rows ELSE coalesce(t.kpi_rows, 0) END AS BIGINT) AS expected,
       CAST(coalesce(m.missing, 0) AS BIGINT) AS missing, CAST(p.error_cells AS BIGINT) AS error_cells,
       p.rows = CASE WHEN p.block = 'total' THEN t.total_rows ELSE coalesce(t.kpi_rows, 0) END
           AND coalesce(m.missing, 0) = 0 AND p.error_cells = 0 AS ok
FROM per_block p LEFT JOIN total t USING (sheet) LEFT JOIN missing m USING (sheet, block)
