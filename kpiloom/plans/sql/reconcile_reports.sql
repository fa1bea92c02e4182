-- reconcile_reports: monthly valid settings by calendar month, Friday-closing and Sunday-closing month.
WITH months AS (
    SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2025-10-01', DATE '2026-12-01', INTERVAL 1 MONTH) t(m)
),
st AS (
    SELECT DISTINCT ON (setting_id) CAST(set_at AS DATE) AS d FROM settings WHERE valid = 1 AND set_at IS NOT NULL
),
tagged AS (
    SELECT CAST(date_trunc('month', d) AS DATE) AS cal_m,
           CAST(date_trunc('month', d + to_days(CAST((5 - isodow(d) + 7) % 7 AS INTEGER))) AS DATE) AS fri_m,
           CAST(date_trunc('month', d + to_days(CAST((7 - isodow(d)) % 7 AS INTEGER))) AS DATE) AS sun_m
    FROM st
),
days AS (
    SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2025-10-01', DATE '2026-12-31', INTERVAL 1 DAY) t(d)
),
bd AS (
    SELECT CAST(date_trunc('month', day) AS DATE) AS month,
           CAST(count(*) FILTER (WHERE isodow(day) <= 5 AND day NOT IN (SELECT day FROM holidays)) AS INTEGER) AS business_days,
           count(*) AS n_days
    FROM days GROUP BY 1
)
SELECT m.month,
       CAST((SELECT count(*) FROM tagged WHERE cal_m = m.month) AS BIGINT) AS calendar,
       CAST((SELECT count(*) FROM tagged WHERE fri_m = m.month) AS BIGINT) AS friday,
       CAST((SELECT count(*) FROM tagged WHERE sun_m = m.month) AS BIGINT) AS sunday,
       CAST((SELECT count(*) FROM tagged WHERE fri_m = m.month) - (SELECT count(*) FROM tagged WHERE sun_m = m.month) AS BIGINT) AS closing_gap,
       bd.business_days,
       (SELECT count(*) FROM tagged WHERE cal_m = m.month) / nullif(bd.business_days, 0) AS per_business_day,
       (SELECT count(*) FROM tagged WHERE cal_m = m.month) / bd.n_days AS per_calendar_day
FROM months m JOIN bd USING (month)
