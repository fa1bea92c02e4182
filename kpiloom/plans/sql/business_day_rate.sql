-- business_day_rate: monthly in-scope settings and counted deals per business day.
WITH months AS (
    SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2025-10-01', DATE '2026-12-01', INTERVAL 1 MONTH) t(m)
),
days AS (
    SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2025-10-01', DATE '2026-12-31', INTERVAL 1 DAY) t(d)
),
bd AS (
    SELECT CAST(date_trunc('month', day) AS DATE) AS month,
           CAST(count(*) FILTER (WHERE isodow(day) <= 5 AND day NOT IN (SELECT day FROM holidays)) AS INTEGER) AS business_days
    FROM days GROUP BY 1
),
st AS (
    SELECT CAST(date_trunc('month', set_at) AS DATE) AS month, count(*) AS settings
    FROM (SELECT DISTINCT ON (setting_id) * FROM settings WHERE valid = 1 AND employment IS DISTINCT FROM 'part_time')
    WHERE set_at IS NOT NULL GROUP BY 1
),
dl AS (
    SELECT CAST(date_trunc('month', closed_on) AS DATE) AS month, count(*) AS deals
    FROM (SELECT DISTINCT ON (deal_id) * FROM deals WHERE employment IS DISTINCT FROM 'part_time' AND hands IS DISTINCT FROM 0)
    GROUP BY 1
)
SELECT month, business_days, CAST(coalesce(settings, 0) AS BIGINT) AS settings, CAST(coalesce(deals, 0) AS BIGINT) AS deals,
       coalesce(settings, 0) / nullif(business_days, 0) AS settings_per_day,
       coalesce(deals, 0) / nullif(business_days, 0) AS deals_per_day
FROM months LEFT JOIN bd USING (month) LEFT JOIN st USING (month) LEFT JOIN dl USING (month)
