-- multi_grain_counts: in-scope settings per quarter and block as cases, distinct candidates and companies.
WITH quarters(fiscal_quarter) AS (VALUES ('FY2026-Q1'), ('FY2026-Q2'), ('FY2026-Q3'), ('FY2026-Q4'), ('FY2027-Q1')),
blocks(block) AS (VALUES ('total'), ('partner_referral'), ('own_scouting'), ('career_site'), ('hr_referral'),
                         ('advisor_list'), ('other')),
st AS (
    SELECT DISTINCT ON (setting_id) *,
           'FY' || year(set_at + INTERVAL 3 MONTH) || '-Q' || quarter(set_at + INTERVAL 3 MONTH) AS fiscal_quarter
    FROM settings WHERE valid = 1 AND employment IS DISTINCT FROM 'part_time' AND set_at IS NOT NULL
),
b AS (
    SELECT fiscal_quarter, 'total' AS block, candidate_id, company_id FROM st
    UNION ALL
    SELECT fiscal_quarter, lower(trim(channel)), candidate_id, company_id FROM st
    WHERE lower(trim(channel)) IN (SELECT block FROM blocks WHERE block <> 'total')
),
a AS (
    SELECT fiscal_quarter, block, count(*) AS cases, count(DISTINCT candidate_id) AS candidates,
           count(DISTINCT company_id) AS companies
    FROM b GROUP BY ALL
)
SELECT q.fiscal_quarter, bl.block, CAST(coalesce(cases, 0) AS BIGINT) AS cases,
       CAST(coalesce(candidates, 0) AS BIGINT) AS candidates, CAST(coalesce(companies, 0) AS BIGINT) AS companies
FROM quarters q CROSS JOIN blocks bl LEFT JOIN a ON a.fiscal_quarter = q.fiscal_quarter AND a.block = bl.block
