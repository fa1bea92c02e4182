-- quarter_snapshot_history: own matchings per fiscal quarter as loaded before each cutoff.
WITH cutoffs(cutoff) AS (VALUES (DATE '2026-01-15'), (DATE '2026-04-15'), (DATE '2026-07-15'), (DATE '2026-10-15'),
                                (DATE '2027-01-15')),
quarters(fiscal_quarter, q_first) AS (
    VALUES ('FY2026-Q1', DATE '2025-10-01'), ('FY2026-Q2', DATE '2026-01-01'), ('FY2026-Q3', DATE '2026-04-01'),
           ('FY2026-Q4', DATE '2026-07-01'), ('FY2027-Q1', DATE '2026-10-01'), ('FY2027-Q2', DATE '2027-01-01')
),
own AS (
    SELECT DISTINCT matching_id, requested_at, loaded_at FROM matchings
    WHERE ownership = 'self' AND reason IS DISTINCT FROM '#response_approved#'
      AND matcher_id IS NOT NULL AND requested_at IS NOT NULL
)
SELECT c.cutoff, q.fiscal_quarter,
       CAST((SELECT count(*) FROM own o
             WHERE o.loaded_at < CAST(c.cutoff AS TIMESTAMP)
               AND 'FY' || year(o.requested_at + INTERVAL 3 MONTH) || '-Q' || quarter(o.requested_at + INTERVAL 3 MONTH)
                   = q.fiscal_quarter) AS BIGINT) AS own_matchings
FROM cutoffs c JOIN quarters q ON q.q_first < c.cutoff
