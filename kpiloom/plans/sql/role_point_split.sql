-- role_point_split: deal points split over the four credited roles by the share in force, per staff and quarter.
WITH dl AS (SELECT DISTINCT ON (deal_id) * FROM deals),
roles AS (
    SELECT deal_id, deal_type, closed_on, points, 'interviewer' AS role, interviewer_id AS staff_id FROM dl
    UNION ALL SELECT deal_id, deal_type, closed_on, points, 'matcher', matcher_id FROM dl
    UNION ALL SELECT deal_id, deal_type, closed_on, points, 'candidate_lead', candidate_lead_id FROM dl
    UNION ALL SELECT deal_id, deal_type, closed_on, points, 'sourcer', sourcer_id FROM dl
),
shares AS (
    SELECT r.deal_id, r.role,
           (SELECT arg_max(value, valid_from) FROM rate_rules x
            WHERE x.rule_set = 'role_share' AND x.code = r.deal_type AND x.role = r.role AND x.valid_from <= r.closed_on) AS share
    FROM roles r
)
SELECT r.staff_id, 'FY' || year(r.closed_on + INTERVAL 3 MONTH) || '-Q' || quarter(r.closed_on + INTERVAL 3 MONTH) AS fiscal_quarter,
       CAST(round(sum(r.points * coalesce(s.share, 0)), 2) AS DECIMAL(18, 2)) AS credited
FROM roles r JOIN shares s USING (deal_id, role)
GROUP BY ALL
