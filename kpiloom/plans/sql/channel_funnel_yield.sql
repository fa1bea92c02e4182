-- channel_funnel_yield: funnel stages per quarter and channel block; matchings and proposals take the
-- channel of their candidate's earliest arranged interview.
WITH quarters(fiscal_quarter) AS (VALUES ('FY2026-Q1'), ('FY2026-Q2'), ('FY2026-Q3'), ('FY2026-Q4'), ('FY2027-Q1')),
blocks(block) AS (VALUES ('total'), ('partner_referral'), ('own_scouting'), ('career_site'), ('hr_referral'),
                         ('advisor_list'), ('other')),
stages(stage_no, stage) AS (VALUES (1, 'interviews_held'), (2, 'matchings'), (3, 'proposals'), (4, 'settings'), (5, 'deals')),
iv AS (SELECT DISTINCT ON (interview_id) * FROM interviews),
cand AS (
    SELECT candidate_id, channel AS candidate_channel FROM iv WHERE set_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY candidate_id ORDER BY set_at, interview_id) = 1
),
mt AS (SELECT DISTINCT ON (matching_id) * FROM matchings),
cur AS (SELECT * FROM proposals QUALIFY row_number() OVER (PARTITION BY proposal_id ORDER BY updated_at DESC) = 1),
dated AS (
    SELECT 1 AS stage_no, held_at AS ts, channel FROM iv WHERE held_at IS NOT NULL AND kind IS DISTINCT FROM 0
    UNION ALL SELECT 2, mt.requested_at, c.candidate_channel FROM mt LEFT JOIN cand c USING (candidate_id)
    UNION ALL SELECT 3, p.client_status_at, c.candidate_channel
              FROM cur p LEFT JOIN mt m USING (matching_id) LEFT JOIN cand c ON c.candidate_id = m.candidate_id
              WHERE p.client_status IS NOT NULL
    UNION ALL SELECT 4, set_at, channel FROM (SELECT DISTINCT ON (setting_id) * FROM settings
                                              WHERE valid = 1 AND employment IS DISTINCT FROM 'part_time')
    UNION ALL SELECT 5, closed_on, channel FROM (SELECT DISTINCT ON (deal_id) * FROM deals
                                                 WHERE employment IS DISTINCT FROM 'part_time' AND hands IS DISTINCT FROM 0)
),
q AS (
    SELECT stage_no, channel, 'FY' || year(ts + INTERVAL 3 MONTH) || '-Q' || quarter(ts + INTERVAL 3 MONTH) AS fiscal_quarter
    FROM dated WHERE ts IS NOT NULL
),
b AS (
    SELECT stage_no, fiscal_quarter, 'total' AS block FROM q
    UNION ALL
    SELECT stage_no, fiscal_quarter, lower(trim(channel)) FROM q
    WHERE lower(trim(channel)) IN (SELECT block FROM blocks WHERE block <> 'total')
),
vol AS (SELECT fiscal_quarter, block, stage_no, count(*) AS volume FROM b GROUP BY ALL),
g AS (
    SELECT qq.fiscal_quarter, bl.block, s.stage_no, s.stage, coalesce(v.volume, 0) AS volume
    FROM quarters qq CROSS JOIN blocks bl CROSS JOIN stages s
    LEFT JOIN vol v ON v.fiscal_quarter = qq.fiscal_quarter AND v.block = bl.block AND v.stage_no = s.stage_no
)
SELECT fiscal_quarter, block, CAST(stage_no AS INTEGER) AS stage_no, stage, CAST(volume AS BIGINT) AS volume,
       volume / nullif(lag(volume) OVER (PARTITION BY fiscal_quarter, block ORDER BY stage_no), 0) AS yield
FROM g
