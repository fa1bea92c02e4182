-- cross_approvals: counts per owner and week slot (months cut at Mondays, slot 6 joins slot 5).
WITH current AS (
    SELECT * FROM proposals
    QUALIFY row_number() OVER (PARTITION BY proposal_id ORDER BY updated_at DESC) = 1
),
rows AS (
    SELECT proposal_id, matcher_id AS staff_id, CAST(decided_at AS DATE) AS d
    FROM current
    WHERE decision = 1 AND response_id IS NULL AND ownership = 'other' AND matcher_id IS NOT NULL AND decided_at IS NOT NULL
),
slotted AS (
    SELECT staff_id, d,
           CAST(least(floor(date_diff('day', date_trunc('week', date_trunc('month', d)),
                                      date_trunc('week', d)) / 7), 4) AS INTEGER) AS n
    FROM rows
),
weeks AS (
    SELECT staff_id, n,
           CAST(CASE WHEN n = 0 THEN date_trunc('month', d)
                     ELSE date_trunc('week', date_trunc('month', d)) + to_days(7 * n) END AS DATE) AS week_start
    FROM slotted
)
SELECT staff_id,
       CAST(year(week_start + INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year,
       strftime(week_start, '%b') || '-' || CAST(n + 1 AS VARCHAR) || 'W' AS week_label,
       week_start,
       CAST(count(*) AS BIGINT) AS actual
FROM weeks
GROUP BY staff_id, n, week_start
