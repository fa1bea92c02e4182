-- definition_drift: rows one KPI definition includes and another omits.
WITH st AS (SELECT DISTINCT ON (setting_id) * FROM settings),
dl AS (SELECT DISTINCT ON (deal_id) * FROM deals),
f AS (
    SELECT 'response_vs_cross_settings' AS comparison,
           coalesce(response_marker = '#response_approved#', FALSE) AS a, coalesce(ownership = 'other', FALSE) AS b FROM st
    UNION ALL
    SELECT 'own_vs_response_settings', response_marker IS NULL AND coalesce(ownership = 'self', FALSE),
           coalesce(response_marker = '#response_approved#', FALSE) FROM st
    UNION ALL
    SELECT 'all_vs_routed_settings', TRUE,
           (response_marker IS NULL AND coalesce(ownership = 'self', FALSE))
           OR coalesce(response_marker = '#response_approved#', FALSE) OR coalesce(ownership = 'other', FALSE) FROM st
    UNION ALL
    SELECT 'deal_scope', employment IS DISTINCT FROM 'part_time' AND hands IS DISTINCT FROM 0, TRUE FROM dl
    UNION ALL
    SELECT 'setting_scope', coalesce(valid = 1, FALSE) AND employment IS DISTINCT FROM 'part_time',
           coalesce(valid = 1, FALSE) FROM st
)
SELECT comparison, CAST(count(*) FILTER (WHERE a AND b) AS BIGINT) AS both,
       CAST(count(*) FILTER (WHERE a AND NOT b) AS BIGINT) AS a_only,
       CAST(count(*) FILTER (WHERE b AND NOT a) AS BIGINT) AS b_only
FROM f GROUP BY comparison
