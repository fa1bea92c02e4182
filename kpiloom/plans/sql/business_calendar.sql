-- business_calendar: business-day ordinals per day of October 2025 - December 2026.
WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2025-10-01', DATE '2026-12-31', INTERVAL 1 DAY) t(d)
),
flags AS (
    SELECT day,
           isodow(day) <= 5 AND day NOT IN (SELECT day FROM holidays) AS is_business_day,
           'FY' || year(day + INTERVAL 3 MONTH) || '-Q' || quarter(day + INTERVAL 3 MONTH) AS fiscal_quarter,
           date_trunc('month', day) AS m
    FROM days
)
SELECT day, is_business_day, fiscal_quarter,
       CAST(sum(is_business_day::INT) OVER (PARTITION BY m ORDER BY day) AS INTEGER) AS month_ordinal,
       CAST(sum(is_business_day::INT) OVER (PARTITION BY fiscal_quarter ORDER BY day) AS INTEGER) AS quarter_ordinal,
       CAST(sum(is_business_day::INT) OVER (PARTITION BY m) AS INTEGER) AS month_business_days,
       CAST(sum(is_business_day::INT) OVER (PARTITION BY fiscal_quarter) AS INTEGER) AS quarter_business_days
FROM flags
