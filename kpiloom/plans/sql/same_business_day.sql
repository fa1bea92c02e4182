-- same_business_day: counts per quarter and block up to the business-day ordinal of 2026-11-18.
WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2025-10-01', DATE '2026-12-31', INTERVAL 1 DAY) t(d)
),
cal AS (
    SELECT day, 'FY' || year(day + INTERVAL 3 MONTH) || '-Q' || quarter(day + INTERVAL 3 MONTH) AS fiscal_quarter,
           sum((isodow(day) <= 5 AND day NOT IN (SELECT day FROM holidays))::INT)
               OVER (PARTITION BY 'FY' || year(day + INTERVAL 3 MONTH) || '-Q' || quarter(day + INTERVAL 3 MONTH)
                     ORDER BY day) AS ord
    FROM days
),
cut AS (SELECT ord AS cut FROM cal WHERE day = DATE '2026-11-18'),
blocks(block) AS (VALUES ('total'), ('partner_referral'), ('own_scouting'), ('career_site'), ('hr_referral'),
                         ('advisor_list'), ('other')),
quarters(fiscal_quarter) AS (VALUES ('FY2026-Q1'), ('FY2026-Q2'), ('FY2026-Q3'), ('FY2026-Q4'), ('FY2027-Q1')),
rows AS (
    SELECT 'iv' AS m, CAST(set_at AS DATE) AS d, channel FROM (SELECT DISTINCT ON (interview_id) * FROM interviews)
    UNION ALL
    SELECT 'st', CAST(set_at AS DATE), channel FROM (SELECT DISTINCT ON (setting_id) * FROM settings
                                                     WHERE valid = 1 AND employment IS DISTINCT FROM 'part_time')
    UNION ALL
    SELECT 'dl', closed_on, channel FROM (SELECT DISTINCT ON (deal_id) * FROM deals
                                          WHERE employment IS DISTINCT FROM 'part_time' AND hands IS DISTINCT FROM 0)
),
kept AS (
    SELECT r.m, r.channel, c.fiscal_quarter FROM rows r JOIN cal c ON c.day = r.d, cut WHERE c.ord <= cut.cut
),
b AS (
    SELECT m, fiscal_quarter, 'total' AS block FROM kept
    UNION ALL
    SELECT m, fiscal_quarter, lower(trim(channel)) FROM kept
    WHERE lower(trim(channel)) IN (SELECT block FROM blocks WHERE block <> 'total')
)
SELECT q.fiscal_quarter, bl.block, CAST((SELECT cut FROM cut) AS INTEGER) AS cut,
       CAST(count(*) FILTER (WHERE m = 'iv') AS BIGINT) AS interviews_set,
       CAST(count(*) FILTER (WHERE m = 'st') AS BIGINT) AS settings,
       CAST(count(*) FILTER (WHERE m = 'dl') AS BIGINT) AS deals
FROM quarters q CROSS JOIN blocks bl LEFT JOIN b ON b.fiscal_quarter = q.fiscal_quarter AND b.block = bl.block
GROUP BY q.fiscal_quarter, bl.block
