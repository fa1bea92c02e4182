-- activity_daily_by_role: per day, role group and KPI; role from the owner's first master row.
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
)
,
staff AS (
    SELECT staff_id, role FROM staff_master WHERE staff_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY row_no) = 1
),
dated AS (
    SELECT CAST(ts AS DATE) AS day, kpi, s.role
    FROM ev LEFT JOIN staff s USING (staff_id)
    WHERE ev.staff_id IS NOT NULL AND ts IS NOT NULL
)
SELECT day, 'all' AS role_group, kpi, CAST(count(*) AS BIGINT) AS actual FROM dated GROUP BY ALL
UNION ALL
SELECT day, role, kpi, CAST(count(*) AS BIGINT) FROM dated WHERE role IS NOT NULL GROUP BY ALL
