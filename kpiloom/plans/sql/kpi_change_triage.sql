-- kpi_change_triage: change against the previous quarter at each month end of 2026, split by cause.
WITH days AS (
    SELECT d::DATE AS day, date_trunc('quarter', d)::DATE AS q,
           sum((isodow(d) <= 5 AND d::DATE NOT IN (SELECT day FROM holidays))::INT)
               OVER (PARTITION BY date_trunc('quarter', d) ORDER BY d) AS ord
    FROM range(TIMESTAMP '2025-10-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY) t(d)
),
dates AS (
    SELECT day AS as_of, q, ord, (q - INTERVAL 3 MONTH)::DATE AS p,
           least((q - INTERVAL 3 MONTH)::DATE + (day - q)::INT, q - 1) AS c
    FROM days WHERE day >= DATE '2026-01-01' AND day = last_day(day)
),
cuts AS (
    SELECT a.*, (SELECT max(day) FROM days b WHERE b.q = a.p AND b.ord <= a.ord) AS b FROM dates a
),
blocks(block) AS (VALUES ('total'), ('partner_referral'), ('own_scouting'), ('career_site'), ('hr_referral'),
                         ('advisor_list'), ('other')),
facts AS (
    SELECT 'interviews_set' AS kpi, set_at::DATE AS day, channel, loaded_at
    FROM (SELECT DISTINCT ON (interview_id) * FROM interviews)
    UNION ALL
    SELECT 'settings', set_at::DATE, channel, loaded_at FROM (SELECT DISTINCT ON (setting_id) * FROM settings
        WHERE valid = 1 AND employment IS DISTINCT FROM 'part_time')
    UNION ALL
    SELECT 'deals', closed_on, channel, loaded_at FROM (SELECT DISTINCT ON (deal_id) * FROM deals
        WHERE employment IS DISTINCT FROM 'part_time' AND hands IS DISTINCT FROM 0)
),
counts AS (
    SELECT as_of, k.kpi, block,
           count_if(f.day BETWEEN q AND as_of) AS current,
           count_if(f.day BETWEEN p AND c) AS by_calendar,
           count_if(f.day BETWEEN p AND b) AS by_business_day,
           count_if(f.day BETWEEN p AND b AND f.loaded_at < b + INTERVAL 32 HOUR) AS known_then
    FROM cuts CROSS JOIN blocks CROSS JOIN (VALUES ('interviews_set'), ('settings'), ('deals')) k(kpi)
    LEFT JOIN facts f ON f.kpi = k.kpi AND f.loaded_at < as_of + INTERVAL 32 HOUR
         AND (block = 'total' OR lower(trim(f.channel)) = block)
    GROUP BY ALL
)
SELECT as_of, kpi, block, current, by_calendar, current - by_calendar AS change,
       by_business_day - by_calendar AS calendar_effect, known_then - by_business_day AS late_row_effect,
       current - known_then AS real_change
FROM counts
