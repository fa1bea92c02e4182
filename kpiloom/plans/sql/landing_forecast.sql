-- landing_forecast: confirmed deals plus grade-weighted expected deals per week of FY2027-Q1, as of 2026-11-18.
WITH weeks AS (
    SELECT CAST(greatest(date_trunc('week', d), DATE '2026-10-01') AS DATE) AS week_start,
           CAST(least(date_trunc('week', d) + INTERVAL 6 DAY, DATE '2026-12-31') AS DATE) AS week_end
    FROM generate_series(DATE '2026-10-01', DATE '2026-12-31', INTERVAL 1 DAY) t(d)
    GROUP BY ALL
),
confirmed AS (
    SELECT CAST(greatest(date_trunc('week', closed_on), DATE '2026-10-01') AS DATE) AS week_start, count(*) AS confirmed
    FROM (SELECT DISTINCT ON (deal_id) * FROM deals WHERE employment IS DISTINCT FROM 'part_time' AND hands IS DISTINCT FROM 0)
    WHERE closed_on BETWEEN DATE '2026-10-01' AND DATE '2026-11-18' GROUP BY 1
),
rates AS (
    SELECT code AS grade, arg_max(value, valid_from) AS rate FROM rate_rules
    WHERE rule_set = 'grade_close_rate' AND valid_from <= DATE '2026-11-18' GROUP BY code
),
expected AS (
    SELECT CAST(greatest(date_trunc('week', s.negotiation_on), DATE '2026-10-01') AS DATE) AS week_start,
           sum(r.rate) AS expected
    FROM (SELECT DISTINCT ON (setting_id) * FROM settings WHERE valid = 1 AND employment IS DISTINCT FROM 'part_time') s
    JOIN rates r ON r.grade = s.grade
    WHERE s.negotiation_on > DATE '2026-11-18' AND s.negotiation_on <= DATE '2026-12-31'
      AND s.setting_id NOT IN (SELECT setting_id FROM deals WHERE setting_id IS NOT NULL AND closed_on <= DATE '2026-11-18')
    GROUP BY 1
)
SELECT w.week_start, w.week_end, CAST(coalesce(c.confirmed, 0) AS BIGINT) AS confirmed,
       CAST(coalesce(e.expected, 0) AS DOUBLE) AS expected,
       CAST(sum(coalesce(c.confirmed, 0) + coalesce(e.expected, 0)) OVER (ORDER BY w.week_start) AS DOUBLE) AS landing
FROM weeks w LEFT JOIN confirmed c USING (week_start) LEFT JOIN expected e USING (week_start)
