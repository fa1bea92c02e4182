-- productivity_report_refresh: 42 KPIs per fiscal quarter and block (total + six channels).
WITH quarters(fiscal_quarter, q_first, q_last) AS (
    VALUES ('FY2026-Q1', DATE '2025-10-01', DATE '2025-12-31'),
           ('FY2026-Q2', DATE '2026-01-01', DATE '2026-03-31'),
           ('FY2026-Q3', DATE '2026-04-01', DATE '2026-06-30'),
           ('FY2026-Q4', DATE '2026-07-01', DATE '2026-09-30'),
           ('FY2027-Q1', DATE '2026-10-01', DATE '2026-12-31')
),
blocks(block, block_no) AS (
    VALUES ('total', 0), ('partner_referral', 1), ('own_scouting', 2), ('career_site', 3),
           ('hr_referral', 4), ('advisor_list', 5), ('other', 6)
),
grid AS (SELECT fiscal_quarter, block, block_no FROM quarters, blocks),
staff AS (
    SELECT * FROM staff_master WHERE staff_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY row_no) = 1
),
hc AS (
    SELECT q.fiscal_quarter, count(DISTINCT s.staff_id) AS hc
    FROM quarters q JOIN staff s
      ON s.role IN ('candidate_agent_a', 'candidate_agent_b', 'company_agent')
     AND s.joined_on <= q.q_last AND (s.left_on IS NULL OR s.left_on >= q.q_first)
    GROUP BY q.fiscal_quarter
),
iv AS (SELECT DISTINCT ON (interview_id) * FROM interviews),
iv_rows AS (
    SELECT 'set' AS m, kind, channel,
           'FY' || year(set_at + INTERVAL 3 MONTH) || '-Q' || quarter(set_at + INTERVAL 3 MONTH) AS fiscal_quarter
    FROM iv WHERE set_at IS NOT NULL
    UNION ALL
    SELECT 'held', kind, channel,
           'FY' || year(held_at + INTERVAL 3 MONTH) || '-Q' || quarter(held_at + INTERVAL 3 MONTH)
    FROM iv WHERE held_at IS NOT NULL AND kind IS DISTINCT FROM 0
),
st AS (
    SELECT DISTINCT ON (setting_id) *,
           'FY' || year(set_at + INTERVAL 3 MONTH) || '-Q' || quarter(set_at + INTERVAL 3 MONTH) AS fiscal_quarter
    FROM settings WHERE valid = 1 AND employment IS DISTINCT FROM 'part_time' AND set_at IS NOT NULL
),
st_q AS (
    SELECT *, CASE WHEN interview_on IS NULL THEN FALSE ELSE
              'FY' || year(interview_on + INTERVAL 3 MONTH) || '-Q' || quarter(interview_on + INTERVAL 3 MONTH)
              = fiscal_quarter END AS same_q
    FROM st
),
persons AS (
    SELECT * FROM st_q
    QUALIFY row_number() OVER (PARTITION BY candidate_id, fiscal_quarter ORDER BY set_at, setting_id) = 1
),
companies AS (
    SELECT * FROM st_q
    QUALIFY row_number() OVER (PARTITION BY company_id, fiscal_quarter ORDER BY set_at, setting_id) = 1
),
dl AS (
    SELECT DISTINCT ON (deal_id) *,
           'FY' || year(closed_on + INTERVAL 3 MONTH) || '-Q' || quarter(closed_on + INTERVAL 3 MONTH) AS fiscal_quarter
    FROM deals WHERE employment IS DISTINCT FROM 'part_time' AND hands IS DISTINCT FROM 0
),
-- every row counts in 'total' and, when its channel is one of the six, in that channel's block
iv_b AS (SELECT *, 'total' AS block FROM iv_rows UNION ALL
         SELECT *, lower(trim(channel)) FROM iv_rows WHERE lower(trim(channel)) IN (SELECT block FROM blocks WHERE block_no > 0)),
st_b AS (SELECT *, 'total' AS block FROM st_q UNION ALL
         SELECT *, lower(trim(channel)) FROM st_q WHERE lower(trim(channel)) IN (SELECT block FROM blocks WHERE block_no > 0)),
p_b AS (SELECT *, 'total' AS block FROM persons UNION ALL
        SELECT *, lower(trim(channel)) FROM persons WHERE lower(trim(channel)) IN (SELECT block FROM blocks WHERE block_no > 0)),
c_b AS (SELECT *, 'total' AS block FROM companies UNION ALL
        SELECT *, lower(trim(channel)) FROM companies WHERE lower(trim(channel)) IN (SELECT block FROM blocks WHERE block_no > 0)),
d_b AS (SELECT *, 'total' AS block FROM dl UNION ALL
        SELECT *, lower(trim(channel)) FROM dl WHERE lower(trim(channel)) IN (SELECT block FROM blocks WHERE block_no > 0)),
iv_a AS (SELECT fiscal_quarter, block, count(*) FILTER (WHERE m = 'set') AS iv_set,
                count(*) FILTER (WHERE m = 'held') AS iv_held,
                count(*) FILTER (WHERE m = 'held' AND kind = 1) AS iv_new,
                count(*) FILTER (WHERE m = 'held' AND kind = 2) AS iv_repeat
         FROM iv_b GROUP BY ALL),
st_a AS (SELECT fiscal_quarter, block, count(*) AS sc_cases, count(*) FILTER (WHERE kind IN (0, 1)) AS sc_new,
                count(*) FILTER (WHERE kind = 2) AS sc_repeat, count(*) FILTER (WHERE hands = 1) AS sc_single,
                count(*) FILTER (WHERE hands = 2) AS sc_dual, count(*) FILTER (WHERE same_q) AS sc_fromq
         FROM st_b GROUP BY ALL),
p_a AS (SELECT fiscal_quarter, block, count(*) AS sp_persons,
               count(*) FILTER (WHERE kind IS DISTINCT FROM 2) AS sp_new,
               count(*) FILTER (WHERE kind = 2) AS sp_repeat, count(*) FILTER (WHERE hands = 1) AS sp_single,
               count(*) FILTER (WHERE same_q) AS sp_fromq
        FROM p_b GROUP BY ALL),
c_a AS (SELECT fiscal_quarter, block, count(*) AS co_companies FROM c_b GROUP BY ALL),
d_a AS (SELECT fiscal_quarter, block, count(*) AS dl_deals, count(*) FILTER (WHERE kind IS DISTINCT FROM 2) AS dl_new,
               count(*) FILTER (WHERE kind = 2) AS dl_repeat, count(*) FILTER (WHERE hands = 1) AS dl_single,
               count(*) FILTER (WHERE hands = 2) AS dl_dual, avg(base_salary) AS dl_avg
        FROM d_b GROUP BY ALL),
m AS (
    SELECT g.fiscal_quarter, g.block, g.block_no, coalesce(hc.hc, 0) AS hc,
           coalesce(iv_set, 0) iv_set, coalesce(iv_held, 0) iv_held, coalesce(iv_new, 0) iv_new,
           coalesce(iv_repeat, 0) iv_repeat, coalesce(sc_cases, 0) sc_cases, coalesce(sc_new, 0) sc_new,
           coalesce(sc_repeat, 0) sc_repeat, coalesce(sc_single, 0) sc_single, coalesce(sc_dual, 0) sc_dual,
           coalesce(sc_fromq, 0) sc_fromq, coalesce(sp_persons, 0) sp_persons, coalesce(sp_new, 0) sp_new,
           coalesce(sp_repeat, 0) sp_repeat, coalesce(sp_single, 0) sp_single, coalesce(sp_fromq, 0) sp_fromq,
           coalesce(co_companies, 0) co_companies, coalesce(dl_deals, 0) dl_deals, coalesce(dl_new, 0) dl_new,
           coalesce(dl_repeat, 0) dl_repeat, coalesce(dl_single, 0) dl_single, coalesce(dl_dual, 0) dl_dual,
           round(dl_avg, 2) AS dl_avg
    FROM grid g
    LEFT JOIN hc USING (fiscal_quarter)
    LEFT JOIN iv_a USING (fiscal_quarter, block) LEFT JOIN st_a USING (fiscal_quarter, block)
    LEFT JOIN p_a USING (fiscal_quarter, block) LEFT JOIN c_a USING (fiscal_quarter, block)
    LEFT JOIN d_a USING (fiscal_quarter, block)
),
kpis AS (
    SELECT fiscal_quarter, block, block_no, k.kpi, k.kpi_no, k.value
    FROM m, LATERAL (VALUES
        ('kpi_headcount.headcount', 1, hc::DOUBLE),
        ('kpi_interviews_set.interviews_set', 2, iv_set::DOUBLE),
        ('kpi_interviews_set.per_agent', 3, iv_set / nullif(hc, 0)),
        ('kpi_interviews_held.held', 4, iv_held::DOUBLE),
        ('kpi_interviews_held.per_agent', 5, iv_held / nullif(hc, 0)),
        ('kpi_interviews_held.new', 6, iv_new::DOUBLE),
        ('kpi_interviews_held.repeat', 7, iv_repeat::DOUBLE),
        ('kpi_setting_cases.cases', 8, sc_cases::DOUBLE),
        ('kpi_setting_cases.per_agent', 9, sc_cases / nullif(hc, 0)),
        ('kpi_setting_cases.new', 10, sc_new::DOUBLE),
        ('kpi_setting_cases.repeat', 11, sc_repeat::DOUBLE),
        ('kpi_setting_cases.single', 12, sc_single::DOUBLE),
        ('kpi_setting_cases.dual', 13, sc_dual::DOUBLE),
        ('kpi_setting_cases.from_quarter_interviews', 14, sc_fromq::DOUBLE),
        ('kpi_setting_persons.persons', 15, sp_persons::DOUBLE),
        ('kpi_setting_persons.per_agent', 16, sp_persons / nullif(hc, 0)),
        ('kpi_setting_persons.new', 17, sp_new::DOUBLE),
        ('kpi_setting_persons.repeat', 18, sp_repeat::DOUBLE),
        ('kpi_setting_persons.single', 19, sp_single::DOUBLE),
        ('kpi_setting_persons.from_quarter_interviews', 20, sp_fromq::DOUBLE),
        ('kpi_same_quarter_share.share', 21, sp_fromq / nullif(iv_new, 0)),
        ('kpi_setting_companies.companies', 22, co_companies::DOUBLE),
        ('kpi_setting_companies.per_agent', 23, co_companies / nullif(hc, 0)),
        ('kpi_setting_rates.case_rate', 24, sc_cases / nullif(iv_set, 0)),
        ('kpi_setting_rates.new_case_rate', 25, sc_new / nullif(iv_set, 0)),
        ('kpi_setting_rates.person_rate', 26, sp_persons / nullif(iv_set, 0)),
        ('kpi_setting_rates.new_person_rate', 27, sp_new / nullif(iv_set, 0)),
        ('kpi_cases_per_person.all', 28, sc_cases / nullif(sp_persons, 0)),
        ('kpi_cases_per_person.new', 29, sc_new / nullif(sp_new, 0)),
        ('kpi_cases_per_person.repeat', 30, sc_repeat / nullif(sp_repeat, 0)),
        ('kpi_deals.deals', 31, dl_deals::DOUBLE),
        ('kpi_deals.per_agent', 32, dl_deals / nullif(hc, 0)),
        ('kpi_deals.new', 33, dl_new::DOUBLE),
        ('kpi_deals.repeat', 34, dl_repeat::DOUBLE),
        ('kpi_deals.single', 35, dl_single::DOUBLE),
        ('kpi_deals.dual', 36, dl_dual::DOUBLE),
        ('kpi_close_rates.all', 37, dl_deals / nullif(sc_cases, 0)),
        ('kpi_close_rates.new', 38, dl_new / nullif(sc_new, 0)),
        ('kpi_close_rates.repeat', 39, dl_repeat / nullif(sc_repeat, 0)),
        ('kpi_close_rates.single', 40, dl_single / nullif(sc_single, 0)),
        ('kpi_close_rates.dual', 41, dl_dual / nullif(sc_dual, 0)),
        ('kpi_avg_base_salary.avg_base_salary', 42, dl_avg::DOUBLE)
    ) AS k(kpi, kpi_no, value)
)
SELECT fiscal_quarter, block, CAST(block_no AS INTEGER) AS block_no, kpi, CAST(kpi_no AS INTEGER) AS kpi_no,
       CAST(value AS DOUBLE) AS value
FROM kpis
WHERE block = 'total' OR kpi <> 'kpi_headcount.headcount'
