-- coerce_entered: report period cells typed as numbers the way a user-entered cell is read.
WITH g AS (SELECT DISTINCT ON (sheet, row_no) * FROM sheet_cells WHERE sheet LIKE 'productivity\_report\_%' ESCAPE '\'),
hdr AS (
    SELECT sheet, CAST(generate_subscripts(cells, 1) AS INTEGER) AS col_no, unnest(cells) AS period FROM g WHERE row_no = 1
),
cells AS (
    SELECT d.sheet, d.row_no, d.cells[1] AS block, d.cells[3] AS label, h.period, d.cells[h.col_no] AS text
    FROM g d JOIN hdr h ON h.sheet = d.sheet AND h.col_no >= 4
    WHERE d.row_no >= 2
)
SELECT sheet, row_no, block, label, period, text,
       CASE WHEN regexp_full_match(trim(text), '([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?')
            THEN CAST(replace(trim(text), ',', '') AS DOUBLE)
            WHEN regexp_full_match(trim(text), '([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?%')
            THEN CAST(replace(replace(trim(text), ',', ''), '%', '') AS DOUBLE) / 100 END AS value
FROM cells
