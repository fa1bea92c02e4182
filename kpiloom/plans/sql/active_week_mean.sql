-- active_week_mean: per person, month and activity KPI, the mean count over the week slots with activity.
WITH cur AS (
    SELECT * FROM proposals QUALIFY row_number() OVER (PARTITION BY proposal_id ORDER BY updated_at DESC) = 1
),
ev AS (
    SELECT DISTINCT 'own_interviews' AS kpi, interview_id AS id, interviewer_id AS staff_id, held_at AS ts FROM interviews WHERE kind = 1
    UNION ALL SELECT DISTINCT 'own_matchings', matching_id, matcher_id, requested_at FROM matchings WHERE ownership = 'self' AND reason IS DISTINCT FROM '#response_approved#'
    UNION ALL SELECT 'own_approvals', proposal_id, matcher_id, decided_at FROM cur WHERE decision = 1 AND response_id IS NULL AND ownership = 'self'
    UNION ALL SELECT 'own_proposals', proposal_id, matcher_id, client_status_at FROM cur WHERE client_status IS NOT NULL AND response_id IS NULL AND ownership = 'self'
    UNION ALL SELECT DISTINCT 'own_settings', setting_id, candidate_agent_id, set_at FROM settings WHERE response_marker IS NULL AND ownership = 'self'
    UNION ALL SELECT DISTINCT 'distribution_counts', distribution_id, sender_id, created_at FROM distributions
    UNION ALL SELECT 'responses', proposal_id, matcher_id, decided_at FROM cur WHERE decision IS NOT NULL AND response_id IS NOT NULL
    UNION ALL SELECT 'response_proposals', proposal_id, matcher_id, client_status_at FROM cur WHERE client_status IS NOT NULL AND response_id IS NOT NULL
    UNION ALL SELECT DISTINCT 'response_settings', setting_id, candidate_agent_id, set_at FROM settings WHERE response_marker = '#response_approved#'
    UNION ALL SELECT DISTINCT 'cross_matchings', matching_id, matcher_id, requested_at FROM matchings WHERE ownership = 'other' AND reason IS DISTINCT FROM '#response_approved#'
    UNION ALL SELECT 'cross_approvals', proposal_id, matcher_id, decided_at FROM cur WHERE decision = 1 AND response_id IS NULL AND ownership = 'other'
    UNION ALL SELECT 'cross_proposals', proposal_id, matcher_id, client_status_at FROM cur WHERE client_status IS NOT NULL AND response_id IS NULL AND ownership = 'other'
    UNION ALL SELECT DISTINCT 'cross_settings', setting_id, candidate_agent_id, set_at FROM settings WHERE ownership = 'other'
),
slotted AS (
    SELECT kpi, staff_id, CAST(ts AS DATE) AS d,
           CAST(least(floor(date_diff('day', date_trunc('week', date_trunc('month', CAST(ts AS DATE))),
                                      date_trunc('week', CAST(ts AS DATE))) / 7), 4) AS INTEGER) AS n
    FROM ev WHERE staff_id IS NOT NULL AND ts IS NOT NULL
),
slots AS (
    SELECT kpi, staff_id, CAST(date_trunc('month', d) AS DATE) AS month, n, count(*) AS c FROM slotted GROUP BY ALL
),
persons AS (SELECT DISTINCT staff_id FROM staff_master WHERE staff_id IS NOT NULL),
months AS (SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2025-10-01', DATE '2026-12-01', INTERVAL 1 MONTH) t(m)),
kpis(kpi) AS (VALUES ('own_interviews'), ('own_matchings'), ('own_approvals'), ('own_proposals'), ('own_settings'),
                     ('distribution_counts'), ('responses'), ('response_proposals'), ('response_settings'),
                     ('cross_matchings'), ('cross_approvals'), ('cross_proposals'), ('cross_settings')),
agg AS (SELECT staff_id, month, kpi, sum(c) AS total, count(*) FILTER (WHERE c > 0) AS active FROM slots GROUP BY ALL)
SELECT p.staff_id, m.month, k.kpi, CAST(coalesce(a.total, 0) AS BIGINT) AS total,
       CAST(coalesce(a.active, 0) AS INTEGER) AS active_weeks,
       CAST(a.total AS DOUBLE) / nullif(a.active, 0) AS mean_active
FROM persons p CROSS JOIN months m CROSS JOIN kpis k
LEFT JOIN agg a ON a.staff_id = p.staff_id AND a.month = m.month AND a.kpi = k.kpi
