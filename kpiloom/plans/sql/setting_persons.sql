-- setting_persons: first in-scope setting of each candidate in each fiscal quarter.
WITH st AS (
    SELECT DISTINCT ON (setting_id) *,
           'FY' || year(set_at + INTERVAL 3 MONTH) || '-Q' || quarter(set_at + INTERVAL 3 MONTH) AS fiscal_quarter
    FROM settings WHERE valid = 1 AND employment IS DISTINCT FROM 'part_time' AND set_at IS NOT NULL
)
SELECT candidate_id, fiscal_quarter, setting_id, set_at, channel, kind, hands, interview_on,
       CAST(count(*) OVER (PARTITION BY candidate_id, fiscal_quarter) AS BIGINT) AS settings_in_quarter
FROM st
QUALIFY row_number() OVER (PARTITION BY candidate_id, fiscal_quarter ORDER BY set_at, setting_id) = 1
