-- repeat_point_share: partner-repeat points of each shared account credited by our share of filled slots.
WITH s AS (
    SELECT account_id, count(*) FILTER (WHERE filled_by = 'ours') AS ours, count(filled_by) AS filled
    FROM (SELECT DISTINCT ON (slot_id) * FROM partner_slots) GROUP BY account_id HAVING count(filled_by) > 0
),
p AS (
    SELECT company_id AS account_id, sum(points) AS new_points
    FROM (SELECT DISTINCT ON (deal_id) * FROM deals) WHERE deal_type = 'partner_repeat' GROUP BY 1
)
SELECT account_id, CAST(ours AS BIGINT) AS ours, CAST(filled AS BIGINT) AS filled,
       CAST(coalesce(new_points, 0) AS DECIMAL(18, 2)) AS new_points,
       CAST(round(CAST(coalesce(new_points, 0) AS DECIMAL(38, 10)) * ours / filled, 2) AS DECIMAL(18, 2)) AS credited
FROM s LEFT JOIN p USING (account_id)
