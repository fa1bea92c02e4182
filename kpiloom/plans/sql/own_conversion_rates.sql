-- own_conversion_rates: own-route conversion rates per person and week slot, actual and plan.
WITH cur AS (
    SELECT * FROM proposals QUALIFY row_number() OVER (PARTITION BY proposal_id ORDER BY updated_at DESC) = 1
),
ev AS (
    SELECT DISTINCT 'own_interviews' AS kpi, interview_id AS id, interviewer_id AS staff_id, held_at AS ts FROM interviews WHERE kind = 1
    UNION ALL SELECT DISTINCT 'own_matchings', matching_id, matcher_id, requested_at FROM matchings WHERE ownership = 'self' AND reason IS DISTINCT FROM '#response_approved#'
    UNION ALL SELECT 'own_approvals', proposal_id, matcher_id, decided_at FROM cur WHERE decision = 1 AND response_id IS NULL AND ownership = 'self'
    UNION ALL SELECT 'own_proposals', proposal_id, matcher_id, client_status_at FROM cur WHERE client_status IS NOT NULL AND response_id IS NULL AND ownership = 'self'
    UNION ALL SELECT DISTINCT 'own_settings', setting_id, candidate_agent_id, set_at FROM settings WHERE response_marker IS NULL AND ownership = 'self'
),
slotted AS (
    SELECT kpi, staff_id, CAST(ts AS DATE) AS d,
           CAST(least(floor(date_diff('day', date_trunc('week', date_trunc('month', CAST(ts AS DATE))),
                                      date_trunc('week', CAST(ts AS DATE))) / 7), 4) AS INTEGER) AS n
    FROM ev WHERE staff_id IS NOT NULL AND ts IS NOT NULL
),
actual AS (
    SELECT kpi, staff_id,
           CAST(CASE WHEN n = 0 THEN date_trunc('month', d)
                     ELSE date_trunc('week', date_trunc('month', d)) + to_days(7 * n) END AS DATE) AS week_start,
           count(*) AS a
    FROM slotted GROUP BY ALL
),
labels AS (
    SELECT *, strftime(week_start, '%b') || '-' || CAST(n + 1 AS VARCHAR) || 'W' AS week_label,
           CAST(year(week_start + INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year
    FROM (
        SELECT CAST(s AS DATE) AS week_start,
               CAST(least(floor(date_diff('day', date_trunc('week', date_trunc('month', CAST(s AS DATE))),
                                          date_trunc('week', CAST(s AS DATE))) / 7), 4) AS INTEGER) AS n
        FROM generate_series(DATE '2024-10-01', DATE '2028-09-30', INTERVAL 1 DAY) t(s)
    )
    WHERE week_start = CASE WHEN n = 0 THEN date_trunc('month', week_start)
                            ELSE date_trunc('week', date_trunc('month', week_start)) + to_days(7 * n) END
),
plan AS (
    SELECT p.kpi, p.owner_id AS staff_id, l.week_start, sum(p.planned) AS p
    FROM plan_rows p JOIN labels l ON l.fiscal_year = p.fiscal_year AND l.week_label = p.period_label
    WHERE p.level = 'person' AND p.owner_id IS NOT NULL
      AND p.kpi IN ('own_interviews', 'own_matchings', 'own_approvals', 'own_proposals', 'own_settings')
    GROUP BY ALL
),
cells AS (
    SELECT staff_id, week_start,
           coalesce(sum(a) FILTER (WHERE kpi = 'own_interviews'), 0) AS ai, coalesce(sum(p) FILTER (WHERE kpi = 'own_interviews'), 0) AS pi,
           coalesce(sum(a) FILTER (WHERE kpi = 'own_matchings'), 0) AS am, coalesce(sum(p) FILTER (WHERE kpi = 'own_matchings'), 0) AS pm,
           coalesce(sum(a) FILTER (WHERE kpi = 'own_approvals'), 0) AS aa, coalesce(sum(p) FILTER (WHERE kpi = 'own_approvals'), 0) AS pa,
           coalesce(sum(a) FILTER (WHERE kpi = 'own_proposals'), 0) AS ap, coalesce(sum(p) FILTER (WHERE kpi = 'own_proposals'), 0) AS pp,
           coalesce(sum(a) FILTER (WHERE kpi = 'own_settings'), 0) AS as_, coalesce(sum(p) FILTER (WHERE kpi = 'own_settings'), 0) AS ps
    FROM (SELECT kpi, staff_id, week_start, a, NULL::DECIMAL(18, 2) AS p FROM actual
          UNION ALL SELECT kpi, staff_id, week_start, NULL, p FROM plan)
    GROUP BY ALL
)
SELECT c.staff_id, l.fiscal_year, l.week_label, c.week_start, r.kpi, r.actual, r.plan
FROM cells c JOIN labels l USING (week_start),
LATERAL (VALUES
    ('approval_rate', aa / nullif(am, 0), CAST(pa AS DOUBLE) / nullif(CAST(pm AS DOUBLE), 0)),
    ('proposal_rate', ap / nullif(aa, 0), CAST(pp AS DOUBLE) / nullif(CAST(pa AS DOUBLE), 0)),
    ('setting_rate', as_ / nullif(ap, 0), CAST(ps AS DOUBLE) / nullif(CAST(pp AS DOUBLE), 0)),
    ('interview_setting_rate', as_ / nullif(ai, 0), CAST(ps AS DOUBLE) / nullif(CAST(pi AS DOUBLE), 0))
) AS r(kpi, actual, plan)
WHERE ai <> 0 OR pi <> 0 OR am <> 0 OR pm <> 0 OR aa <> 0 OR pa <> 0 OR ap <> 0 OR pp <> 0 OR as_ <> 0 OR ps <> 0
