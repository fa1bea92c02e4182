-- staff_master_current: one row per staff id from its first master row.
SELECT staff_id, short_name, role, team, section, employment, joined_on, left_on,
       CAST(count(*) OVER (PARTITION BY staff_id) AS BIGINT) AS rows_in_master
FROM staff_master WHERE staff_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY row_no) = 1
