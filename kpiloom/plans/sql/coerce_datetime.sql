-- coerce_datetime: request-date text of matching exports parsed with each accepted format.
SELECT sheet, row_no, cells[2] AS text,
       coalesce(try_strptime(trim(cells[2]), '%Y/%m/%d %H:%M'), try_strptime(trim(cells[2]), '%Y-%m-%d'),
                try_strptime(trim(cells[2]), '%Y/%m/%d'), try_strptime(trim(cells[2]), '%m/%d/%Y')) AS parsed_at
FROM (SELECT DISTINCT ON (sheet, row_no) * FROM sheet_cells)
WHERE sheet LIKE 'matching\_export\_%' ESCAPE '\' AND row_no >= 2
