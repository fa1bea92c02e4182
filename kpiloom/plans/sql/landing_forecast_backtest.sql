-- landing_forecast_backtest: the quarter landing forecast of every Sunday from the rows known by then.
WITH dates AS (
    SELECT d::DATE AS as_of, (date_trunc('quarter', d) + INTERVAL 3 MONTH - INTERVAL 1 DAY)::DATE AS q_last,
           date_trunc('quarter', d)::DATE AS q_first
    FROM range(TIMESTAMP '2025-10-05', TIMESTAMP '2026-12-28', INTERVAL 7 DAY) t(d)
),
counted AS (
    SELECT DISTINCT ON (deal_id) * FROM deals
    WHERE employment IS DISTINCT FROM 'part_time' AND hands IS DISTINCT FROM 0
),
planned AS (
    SELECT DISTINCT ON (setting_id) * FROM settings
    WHERE valid = 1 AND employment IS DISTINCT FROM 'part_time'
),
expected AS (
    SELECT as_of, sum((
        SELECT value FROM rate_rules r
        WHERE rule_set = 'grade_close_rate' AND r.code = s.grade AND valid_from <= as_of
        ORDER BY valid_from DESC LIMIT 1)) AS expected
    FROM dates JOIN planned s
      ON s.loaded_at::DATE <= as_of AND s.negotiation_on > as_of AND s.negotiation_on <= q_last
    WHERE NOT EXISTS (FROM deals d WHERE d.setting_id = s.setting_id AND d.closed_on <= as_of
                        AND d.loaded_at::DATE <= as_of)
    GROUP BY as_of
),
counts AS (
    SELECT as_of, q_last,
           (SELECT count(*) FROM counted c WHERE c.closed_on BETWEEN q_first AND as_of
              AND c.loaded_at::DATE <= as_of) AS confirmed,
           (SELECT count(*) FROM counted c WHERE c.closed_on BETWEEN q_first AND q_last) AS actual
    FROM dates
)
SELECT as_of, CAST(date_diff('day', as_of, q_last) // 7 AS INTEGER) AS weeks_ahead, confirmed,
       coalesce(expected, 0) AS expected, confirmed + coalesce(expected, 0) AS forecast, actual,
       confirmed + coalesce(expected, 0) - actual AS error
FROM counts LEFT JOIN expected USING (as_of)
