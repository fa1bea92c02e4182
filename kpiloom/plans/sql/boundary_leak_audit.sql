-- boundary_leak_audit: per source and slot, rows an inclusive '<= end date' rule loses.
WITH cur AS (
    SELECT * FROM proposals QUALIFY row_number() OVER (PARTITION BY proposal_id ORDER BY updated_at DESC) = 1
),
ev AS (
    SELECT DISTINCT 'interviews.held_at' AS source, interview_id AS id, held_at AS ts FROM interviews
    UNION ALL SELECT DISTINCT 'matchings.requested_at', matching_id, requested_at FROM matchings
    UNION ALL SELECT 'proposals.decided_at', proposal_id, decided_at FROM cur
    UNION ALL SELECT 'proposals.client_status_at', proposal_id, client_status_at FROM cur
    UNION ALL SELECT DISTINCT 'settings.set_at', setting_id, set_at FROM settings
    UNION ALL SELECT DISTINCT 'distributions.created_at', distribution_id, created_at FROM distributions
),
days AS (
    SELECT CAST(s AS DATE) AS d,
           CAST(least(floor(date_diff('day', date_trunc('week', date_trunc('month', CAST(s AS DATE))),
                                      date_trunc('week', CAST(s AS DATE))) / 7), 4) AS INTEGER) AS n
    FROM generate_series(DATE '2025-10-01', DATE '2026-12-31', INTERVAL 1 DAY) t(s)
),
day_slot AS (
    SELECT d, CAST(CASE WHEN n = 0 THEN date_trunc('month', d)
                        ELSE date_trunc('week', date_trunc('month', d)) + to_days(7 * n) END AS DATE) AS week_start
    FROM days
),
slots AS (SELECT week_start, max(d) AS week_end FROM day_slot GROUP BY week_start),
sources(source) AS (VALUES ('interviews.held_at'), ('matchings.requested_at'), ('proposals.decided_at'),
                           ('proposals.client_status_at'), ('settings.set_at'), ('distributions.created_at')),
counted AS (
    SELECT e.source, s.week_start, count(*) AS half_open,
           count(*) FILTER (WHERE e.ts <= CAST(s.week_end AS TIMESTAMP)) AS through_end
    FROM ev e JOIN day_slot ds ON ds.d = CAST(e.ts AS DATE) JOIN slots s USING (week_start)
    WHERE e.ts IS NOT NULL GROUP BY ALL
)
SELECT src.source, s.week_start, s.week_end, CAST(coalesce(half_open, 0) AS BIGINT) AS half_open,
       CAST(coalesce(through_end, 0) AS BIGINT) AS through_end,
       CAST(coalesce(half_open, 0) - coalesce(through_end, 0) AS BIGINT) AS leaked
FROM sources src CROSS JOIN slots s LEFT JOIN counted c ON c.source = src.source AND c.week_start = s.week_start
