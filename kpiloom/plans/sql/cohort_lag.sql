-- cohort_lag: in-scope settings per quarter, block, newness and quarters since the originating interview.
WITH st AS (
    SELECT DISTINCT ON (setting_id) *,
           'FY' || year(set_at + INTERVAL 3 MONTH) || '-Q' || quarter(set_at + INTERVAL 3 MONTH) AS fiscal_quarter,
           (year(set_at + INTERVAL 3 MONTH) * 4 + quarter(set_at + INTERVAL 3 MONTH))
           - (year(interview_on + INTERVAL 3 MONTH) * 4 + quarter(interview_on + INTERVAL 3 MONTH)) AS lag
    FROM settings WHERE valid = 1 AND employment IS DISTINCT FROM 'part_time' AND set_at IS NOT NULL
),
tagged AS (
    SELECT fiscal_quarter, channel,
           CASE WHEN kind IN (0, 1) THEN 'new' WHEN kind = 2 THEN 'repeat' ELSE 'other' END AS newness,
           CASE lag WHEN 0 THEN 'same_quarter' WHEN 1 THEN 'previous_quarter' WHEN 2 THEN 'two_quarters_back'
                ELSE 'unknown_or_matching' END AS bucket
    FROM st
),
b AS (
    SELECT fiscal_quarter, 'total' AS block, newness, bucket FROM tagged
    UNION ALL
    SELECT fiscal_quarter, lower(trim(channel)), newness, bucket FROM tagged
    WHERE lower(trim(channel)) IN ('partner_referral', 'own_scouting', 'career_site', 'hr_referral', 'advisor_list', 'other')
)
SELECT fiscal_quarter, block, newness, bucket, CAST(count(*) AS BIGINT) AS cases FROM b GROUP BY ALL
