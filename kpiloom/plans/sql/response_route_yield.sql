-- response_route_yield: what job distributions led to, per sender and quarter.
WITH sent AS (SELECT DISTINCT ON (distribution_id) * FROM distributions),
answers AS (
    SELECT * FROM proposals QUALIFY row_number() OVER (PARTITION BY proposal_id ORDER BY updated_at DESC) = 1
),
in_scope AS (SELECT * FROM settings WHERE valid = 1 AND employment IS DISTINCT FROM 'part_time'),
traced AS (
    SELECT distribution_id, sender_id, created_at,
           EXISTS (FROM answers a WHERE a.response_id = distribution_id AND decision IS NOT NULL) AS responded,
           EXISTS (FROM answers a WHERE a.response_id = distribution_id AND client_status IS NOT NULL) AS proposed,
           EXISTS (FROM answers a JOIN matchings m USING (matching_id)
                   JOIN in_scope s ON s.candidate_id = m.candidate_id AND s.company_id = m.company_id
                   WHERE a.response_id = distribution_id AND client_status IS NOT NULL
                     AND s.set_at >= a.client_status_at::DATE) AS with_setting
    FROM sent
)
SELECT sender_id,
       'FY' || year(created_at + INTERVAL 3 MONTH) || '-Q' || quarter(created_at + INTERVAL 3 MONTH) AS fiscal_quarter,
       count(*) AS distributions, count_if(responded) AS responded, count_if(proposed) AS proposed,
       count_if(with_setting) AS with_setting, count_if(responded) / count(*) AS response_rate,
       count_if(proposed) / nullif(count_if(responded), 0) AS proposal_rate,
       count_if(with_setting) / nullif(count_if(proposed), 0) AS setting_rate
FROM traced GROUP BY 1, 2
