-- matching_outcomes: what matchings led to, per matcher and quarter.
WITH made AS (SELECT DISTINCT ON (matching_id) * FROM matchings),
proposed AS (
    SELECT DISTINCT matching_id FROM (
        SELECT * FROM proposals
        QUALIFY row_number() OVER (PARTITION BY proposal_id ORDER BY updated_at DESC) = 1)
    WHERE client_status IS NOT NULL
),
credited AS (
    SELECT DISTINCT matching_id FROM (
        SELECT m.matching_id
        FROM (SELECT DISTINCT ON (setting_id) * FROM settings) s JOIN made m
          ON m.candidate_id = s.candidate_id AND m.company_id = s.company_id
         AND m.requested_at::DATE <= s.set_at::DATE
        WHERE s.valid = 1 AND s.employment IS DISTINCT FROM 'part_time'
        QUALIFY row_number() OVER (PARTITION BY s.setting_id ORDER BY m.requested_at DESC, m.matching_id DESC) = 1)
)
SELECT matcher_id,
       'FY' || year(requested_at + INTERVAL 3 MONTH) || '-Q' || quarter(requested_at + INTERVAL 3 MONTH) AS fiscal_quarter,
       count(*) AS matchings, count(p.matching_id) AS proposed, count(c.matching_id) AS with_setting,
       count(p.matching_id) / count(*) AS proposal_rate, count(c.matching_id) / count(*) AS setting_rate
FROM made LEFT JOIN proposed p USING (matching_id) LEFT JOIN credited c USING (matching_id)
GROUP BY 1, 2
