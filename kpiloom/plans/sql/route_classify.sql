-- route_classify: exactly one route per matching, proposal and setting, response first.
SELECT 'matchings' AS source, matching_id AS id,
       CASE WHEN reason = '#response_approved#' THEN 'response' WHEN ownership = 'self' THEN 'own'
            WHEN ownership = 'other' THEN 'cross' ELSE 'none' END AS route
FROM (SELECT DISTINCT ON (matching_id) * FROM matchings)
UNION ALL
SELECT 'proposals', proposal_id,
       CASE WHEN response_id IS NOT NULL THEN 'response' WHEN ownership = 'self' THEN 'own'
            WHEN ownership = 'other' THEN 'cross' ELSE 'none' END
FROM (SELECT * FROM proposals QUALIFY row_number() OVER (PARTITION BY proposal_id ORDER BY updated_at DESC) = 1)
UNION ALL
SELECT 'settings', setting_id,
       CASE WHEN response_marker = '#response_approved#' THEN 'response'
            WHEN ownership = 'self' AND response_marker IS NULL THEN 'own'
            WHEN ownership = 'other' THEN 'cross' ELSE 'none' END
FROM (SELECT DISTINCT ON (setting_id) * FROM settings)
