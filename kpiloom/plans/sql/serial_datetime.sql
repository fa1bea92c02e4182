-- serial_datetime: raw day serials of matching exports as timestamps, rounded to the second.
SELECT sheet, row_no, raw_cells[2] AS serial_text,
       CASE WHEN regexp_full_match(trim(raw_cells[2]), '-?[0-9]+(\.[0-9]+)?')
            THEN TIMESTAMP '1899-12-30 00:00:00'
                 + to_seconds(CAST(round(CAST(trim(raw_cells[2]) AS DECIMAL(38, 12)) * 86400) AS BIGINT)) END AS parsed_at
FROM (SELECT DISTINCT ON (sheet, row_no) * FROM sheet_cells)
WHERE sheet LIKE 'matching\_export\_%' ESCAPE '\' AND row_no >= 2
