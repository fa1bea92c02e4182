-- interview_cohort_outcomes: stages that candidates reached after their first held interview.
WITH blocks(block, in_channel) AS (
    VALUES ('total', NULL), ('partner_referral', 'partner_referral'), ('own_scouting', 'own_scouting'),
           ('career_site', 'career_site'), ('hr_referral', 'hr_referral'), ('advisor_list', 'advisor_list'),
           ('other', 'other')
),
quarters(fiscal_quarter) AS (VALUES ('FY2026-Q1'), ('FY2026-Q2'), ('FY2026-Q3'), ('FY2026-Q4'), ('FY2027-Q1')),
cohort AS (
    SELECT candidate_id, held_at::DATE AS first_on, lower(trim(channel)) AS channel,
           'FY' || year(held_at + INTERVAL 3 MONTH) || '-Q' || quarter(held_at + INTERVAL 3 MONTH) AS fiscal_quarter
    FROM interviews WHERE held_at IS NOT NULL AND kind IS DISTINCT FROM 0
    QUALIFY row_number() OVER (PARTITION BY candidate_id ORDER BY held_at, interview_id) = 1
),
current_proposals AS (
    SELECT * FROM proposals QUALIFY row_number() OVER (PARTITION BY proposal_id ORDER BY updated_at DESC) = 1
),
followed AS (
    SELECT c.*,
           EXISTS (FROM matchings m WHERE m.candidate_id = c.candidate_id AND m.requested_at::DATE >= first_on) AS matched,
           EXISTS (FROM matchings m JOIN current_proposals p USING (matching_id)
                   WHERE m.candidate_id = c.candidate_id AND p.client_status IS NOT NULL
                     AND p.client_status_at::DATE >= first_on) AS proposed,
           EXISTS (FROM deals d WHERE d.candidate_id = c.candidate_id AND d.closed_on >= first_on
                     AND d.employment IS DISTINCT FROM 'part_time' AND d.hands IS DISTINCT FROM 0) AS closed,
           (SELECT min(date_diff('day', c.first_on, s.set_at::DATE)) FROM settings s
            WHERE s.candidate_id = c.candidate_id AND s.set_at::DATE >= c.first_on
              AND s.valid = 1 AND s.employment IS DISTINCT FROM 'part_time') AS days
    FROM cohort c
)
SELECT q.fiscal_quarter, b.block, count(candidate_id) AS candidates, count_if(matched) AS matched,
       count_if(proposed) AS proposed, count(days) AS with_setting, count_if(closed) AS closed,
       count(days) / nullif(count(candidate_id), 0) AS setting_rate,
       count_if(closed) / nullif(count(candidate_id), 0) AS close_rate, median(days) AS median_days
FROM quarters q CROSS JOIN blocks b
LEFT JOIN followed f ON f.fiscal_quarter = q.fiscal_quarter AND (b.in_channel IS NULL OR f.channel = b.in_channel)
GROUP BY 1, 2
