-- funnel_yield: volume of each funnel stage per fiscal quarter and its yield from the stage before.
WITH quarters(fiscal_quarter) AS (VALUES ('FY2026-Q1'), ('FY2026-Q2'), ('FY2026-Q3'), ('FY2026-Q4'), ('FY2027-Q1')),
stages(stage_no, stage) AS (VALUES (1, 'interviews_held'), (2, 'matchings'), (3, 'proposals'), (4, 'settings'), (5, 'deals')),
cur AS (SELECT * FROM proposals QUALIFY row_number() OVER (PARTITION BY proposal_id ORDER BY updated_at DESC) = 1),
dated AS (
    SELECT 1 AS stage_no, held_at AS ts FROM (SELECT DISTINCT ON (interview_id) * FROM interviews)
    WHERE held_at IS NOT NULL AND kind IS DISTINCT FROM 0
    UNION ALL SELECT 2, requested_at FROM (SELECT DISTINCT ON (matching_id) * FROM matchings)
    UNION ALL SELECT 3, client_status_at FROM cur WHERE client_status IS NOT NULL
    UNION ALL SELECT 4, set_at FROM (SELECT DISTINCT ON (setting_id) * FROM settings
                                     WHERE valid = 1 AND employment IS DISTINCT FROM 'part_time')
    UNION ALL SELECT 5, closed_on FROM (SELECT DISTINCT ON (deal_id) * FROM deals
                                        WHERE employment IS DISTINCT FROM 'part_time' AND hands IS DISTINCT FROM 0)
),
vol AS (
    SELECT 'FY' || year(ts + INTERVAL 3 MONTH) || '-Q' || quarter(ts + INTERVAL 3 MONTH) AS fiscal_quarter,
           stage_no, count(*) AS volume
    FROM dated WHERE ts IS NOT NULL GROUP BY ALL
),
g AS (
    SELECT q.fiscal_quarter, s.stage_no, s.stage, coalesce(v.volume, 0) AS volume
    FROM quarters q CROSS JOIN stages s LEFT JOIN vol v ON v.fiscal_quarter = q.fiscal_quarter AND v.stage_no = s.stage_no
)
SELECT fiscal_quarter, CAST(stage_no AS INTEGER) AS stage_no, stage, CAST(volume AS BIGINT) AS volume,
       volume / nullif(lag(volume) OVER (PARTITION BY fiscal_quarter ORDER BY stage_no), 0) AS yield
FROM g
