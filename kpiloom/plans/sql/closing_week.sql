-- closing_week: valid settings per week ending on Friday (Saturday-Friday) and on Sunday (Monday-Sunday).
WITH st AS (
    SELECT DISTINCT ON (setting_id) CAST(set_at AS DATE) AS d FROM settings WHERE valid = 1 AND set_at IS NOT NULL
)
SELECT 'friday' AS closing_day, CAST(d + to_days(CAST((5 - isodow(d) + 7) % 7 AS INTEGER)) AS DATE) AS week_end,
       CAST(count(*) AS BIGINT) AS settings
FROM st GROUP BY ALL
UNION ALL
SELECT 'sunday', CAST(d + to_days(CAST((7 - isodow(d)) % 7 AS INTEGER)) AS DATE), CAST(count(*) AS BIGINT)
FROM st GROUP BY ALL
