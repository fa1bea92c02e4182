-- late_row_restatement: per source and slot, rows loaded after the morning refresh following the slot.
WITH ev AS (
    SELECT DISTINCT 'interviews.held_at' AS source, interview_id AS id, held_at AS ts, loaded_at FROM interviews
    UNION ALL SELECT DISTINCT 'matchings.requested_at', matching_id, requested_at, loaded_at FROM matchings
    UNION ALL SELECT DISTINCT 'settings.set_at', setting_id, set_at, loaded_at FROM settings
    UNION ALL SELECT DISTINCT 'distributions.created_at', distribution_id, created_at, loaded_at FROM distributions
),
slotted AS (
    SELECT source, loaded_at, CAST(ts AS DATE) AS d,
           CAST(least(floor(date_diff('day', date_trunc('week', date_trunc('month', CAST(ts AS DATE))),
                                      date_trunc('week', CAST(ts AS DATE))) / 7), 4) AS INTEGER) AS n
    FROM ev WHERE ts IS NOT NULL
),
w AS (
    SELECT source, loaded_at, n,
           CAST(CASE WHEN n = 0 THEN date_trunc('month', d)
                     ELSE date_trunc('week', date_trunc('month', d)) + to_days(7 * n) END AS DATE) AS week_start,
           CAST(last_day(d) AS DATE) AS month_last,
           CAST(date_trunc('week', date_trunc('month', d)) + to_days(7 * n + 6) AS DATE) AS week_last
    FROM slotted
),
e AS (
    SELECT source, loaded_at, week_start,
           CASE WHEN n >= 4 THEN month_last ELSE least(month_last, week_last) END AS week_end
    FROM w
)
SELECT source, week_start, week_end,
       CAST(count(*) FILTER (WHERE loaded_at < CAST(week_end AS TIMESTAMP) + INTERVAL 32 HOUR) AS BIGINT) AS published_count,
       CAST(count(*) AS BIGINT) AS final_count,
       CAST(count(*) - count(*) FILTER (WHERE loaded_at < CAST(week_end AS TIMESTAMP) + INTERVAL 32 HOUR) AS BIGINT) AS late_rows
FROM e GROUP BY ALL
