-- matching_sheet_ingest: typed matchings from the export sheets; the latest sheet, then row, wins per id.
WITH g AS (SELECT DISTINCT ON (sheet, row_no) * FROM sheet_cells WHERE sheet LIKE 'matching\_export\_%' ESCAPE '\' AND row_no >= 2),
typed AS (
    SELECT sheet, row_no,
           TRY_CAST(nullif(cells[1], '') AS BIGINT) AS matching_id,
           coalesce(
               CASE WHEN regexp_full_match(trim(raw_cells[2]), '-?[0-9]+(\.[0-9]+)?')
                    THEN TIMESTAMP '1899-12-30 00:00:00'
                         + to_seconds(CAST(round(CAST(trim(raw_cells[2]) AS DECIMAL(38, 12)) * 86400) AS BIGINT)) END,
               try_strptime(trim(cells[2]), '%Y/%m/%d %H:%M'), try_strptime(trim(cells[2]), '%Y-%m-%d'),
               try_strptime(trim(cells[2]), '%Y/%m/%d'), try_strptime(trim(cells[2]), '%m/%d/%Y')) AS requested_at,
           nullif(cells[3], '') AS reason, nullif(cells[4], '') AS ownership,
           TRY_CAST(nullif(cells[5], '') AS BIGINT) AS matcher_id,
           TRY_CAST(nullif(cells[6], '') AS BIGINT) AS candidate_agent_id
    FROM g
)
SELECT matching_id, requested_at, reason, ownership, matcher_id, candidate_agent_id
FROM typed WHERE matching_id IS NOT NULL AND requested_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY matching_id ORDER BY sheet DESC, row_no DESC) = 1
