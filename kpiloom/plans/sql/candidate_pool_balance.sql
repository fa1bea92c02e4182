-- candidate_pool_balance: weekly pools of interviewed, unplaced candidates per section.
WITH sundays AS (SELECT d::DATE AS day FROM range(TIMESTAMP '2025-09-28', TIMESTAMP '2026-12-28', INTERVAL 7 DAY) t(d)),
held AS (SELECT * FROM interviews WHERE held_at IS NOT NULL AND kind IS DISTINCT FROM 0),
located AS (
    SELECT day, candidate_id, section FROM sundays JOIN held h
      ON h.held_at::DATE <= day AND day < (h.held_at::DATE + INTERVAL 6 MONTH)::DATE
    WHERE NOT EXISTS (FROM deals d WHERE d.candidate_id = h.candidate_id AND d.closed_on <= day)
    QUALIFY row_number() OVER (PARTITION BY day, candidate_id ORDER BY held_at DESC, interview_id DESC) = 1
),
members AS (SELECT day, candidate_id, section FROM located UNION ALL SELECT day, candidate_id, 'all' FROM located),
sections AS (SELECT DISTINCT section FROM interviews UNION ALL SELECT 'all'),
agents AS (
    SELECT * FROM (SELECT * FROM staff_master WHERE staff_id IS NOT NULL
                   QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY row_no) = 1)
    WHERE role = 'company_agent'
),
matched AS (
    SELECT DISTINCT day, candidate_id FROM sundays JOIN matchings m
      ON m.requested_at::DATE > day - 7 AND m.requested_at::DATE <= day
),
counts AS (
    SELECT coalesce(n.day, b.day + 7) AS week_end, coalesce(n.section, b.section) AS section,
           count(n.day) AS pool, count(*) FILTER (b.day IS NULL) AS entered, count(*) FILTER (n.day IS NULL) AS departed,
           count(*) FILTER (n.day IS NOT NULL AND m.day IS NOT NULL) AS matched
    FROM members n FULL JOIN members b
      ON b.candidate_id = n.candidate_id AND b.section = n.section AND b.day + 7 = n.day
    LEFT JOIN matched m ON m.candidate_id = n.candidate_id AND m.day = n.day
    GROUP BY 1, 2
)
SELECT s.day AS week_end, c.section, coalesce(pool, 0) AS pool, coalesce(entered, 0) AS entered,
       coalesce(departed, 0) AS departed, coalesce(matched, 0) AS matched, a.n AS company_agents,
       coalesce(pool, 0) / nullif(a.n, 0) AS pool_per_agent
FROM sundays s CROSS JOIN sections c
LEFT JOIN counts k ON k.week_end = s.day AND k.section = c.section
CROSS JOIN LATERAL (
    SELECT count(*) AS n FROM agents
    WHERE (c.section = 'all' OR section = c.section) AND joined_on <= s.day AND (left_on IS NULL OR left_on >= s.day)) a
WHERE s.day >= DATE '2025-10-05'
