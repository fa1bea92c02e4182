-- fact_snapshot_load: rows read, repeats dropped, quarantined and kept per fact table.
WITH iv AS (SELECT DISTINCT ON (interview_id) * FROM interviews),
mt AS (SELECT DISTINCT ON (matching_id) * FROM matchings),
pr AS (SELECT * FROM proposals QUALIFY row_number() OVER (PARTITION BY proposal_id ORDER BY updated_at DESC) = 1),
st AS (SELECT DISTINCT ON (setting_id) * FROM settings),
ds AS (SELECT DISTINCT ON (distribution_id) * FROM distributions),
dl AS (SELECT DISTINCT ON (deal_id) * FROM deals),
s AS (
    SELECT 'interviews' AS table_name, (SELECT count(*) FROM interviews) AS rows_read, (SELECT count(*) FROM iv) AS ids,
           (SELECT count(*) FROM iv WHERE kind IS NOT NULL AND kind NOT IN (0, 1, 2)) AS quarantined
    UNION ALL SELECT 'matchings', (SELECT count(*) FROM matchings), (SELECT count(*) FROM mt),
           (SELECT count(*) FROM mt WHERE reason = '#REF!')
    UNION ALL SELECT 'proposals', (SELECT count(*) FROM proposals), (SELECT count(*) FROM pr), 0
    UNION ALL SELECT 'settings', (SELECT count(*) FROM settings), (SELECT count(*) FROM st),
           (SELECT count(*) FROM st WHERE (kind IS NOT NULL AND kind NOT IN (0, 1, 2)) OR hands IS NULL OR hands NOT IN (0, 1, 2))
    UNION ALL SELECT 'distributions', (SELECT count(*) FROM distributions), (SELECT count(*) FROM ds), 0
    UNION ALL SELECT 'deals', (SELECT count(*) FROM deals), (SELECT count(*) FROM dl),
           (SELECT count(*) FROM dl WHERE (kind IS NOT NULL AND kind NOT IN (0, 1, 2)) OR hands IS NULL OR hands NOT IN (0, 1, 2))
)
SELECT table_name, CAST(rows_read AS BIGINT) AS rows_read, CAST(rows_read - ids AS BIGINT) AS repeats_dropped,
       CAST(quarantined AS BIGINT) AS quarantined, CAST(ids - quarantined AS BIGINT) AS rows_kept
FROM s
