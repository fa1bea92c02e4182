-- quarter_comparison: main funnel counts per quarter and block beside the two previous quarters.
WITH quarters(fiscal_quarter, q_no) AS (VALUES ('FY2026-Q1', 1), ('FY2026-Q2', 2), ('FY2026-Q3', 3), ('FY2026-Q4', 4),
                                              ('FY2027-Q1', 5)),
blocks(block) AS (VALUES ('total'), ('partner_referral'), ('own_scouting'), ('career_site'), ('hr_referral'),
                         ('advisor_list'), ('other')),
kpis(kpi) AS (VALUES ('interviews_set'), ('setting_cases'), ('deals')),
rows AS (
    SELECT 'interviews_set' AS kpi, set_at AS ts, channel FROM (SELECT DISTINCT ON (interview_id) * FROM interviews)
    UNION ALL
    SELECT 'setting_cases', set_at, channel FROM (SELECT DISTINCT ON (setting_id) * FROM settings
                                                  WHERE valid = 1 AND employment IS DISTINCT FROM 'part_time')
    UNION ALL
    SELECT 'deals', closed_on, channel FROM (SELECT DISTINCT ON (deal_id) * FROM deals
                                             WHERE employment IS DISTINCT FROM 'part_time' AND hands IS DISTINCT FROM 0)
),
q AS (
    SELECT kpi, channel, 'FY' || year(ts + INTERVAL 3 MONTH) || '-Q' || quarter(ts + INTERVAL 3 MONTH) AS fiscal_quarter
    FROM rows WHERE ts IS NOT NULL
),
b AS (
    SELECT kpi, fiscal_quarter, 'total' AS block FROM q
    UNION ALL
    SELECT kpi, fiscal_quarter, lower(trim(channel)) FROM q
    WHERE lower(trim(channel)) IN (SELECT block FROM blocks WHERE block <> 'total')
),
v AS (
    SELECT qq.fiscal_quarter, qq.q_no, bl.block, k.kpi,
           (SELECT count(*) FROM b WHERE b.fiscal_quarter = qq.fiscal_quarter AND b.block = bl.block AND b.kpi = k.kpi) AS value
    FROM quarters qq, blocks bl, kpis k
)
SELECT fiscal_quarter, block, kpi, CAST(value AS BIGINT) AS value,
       CAST(lag(value, 1) OVER (PARTITION BY block, kpi ORDER BY q_no) AS BIGINT) AS prev_1,
       CAST(lag(value, 2) OVER (PARTITION BY block, kpi ORDER BY q_no) AS BIGINT) AS prev_2
FROM v
