-- recontact_candidates: interviewed candidates not contacted for six months before 2026-12-15 and not placed.
WITH held AS (
    SELECT * FROM interviews WHERE held_at < DATE '2026-12-16' AND kind IS DISTINCT FROM 0
),
contacts AS (
    SELECT candidate_id, held_at AS contacted FROM held
    UNION ALL SELECT candidate_id, requested_at FROM matchings WHERE requested_at < DATE '2026-12-16'
    UNION ALL SELECT candidate_id, set_at FROM settings WHERE set_at < DATE '2026-12-16'
),
last_contact AS (SELECT candidate_id, max(contacted)::DATE AS last_contact_on FROM contacts GROUP BY 1)
SELECT candidate_id, last_contact_on, held_at::DATE AS last_interview_on, interviewer_id AS agent_id,
       lower(trim(channel)) AS channel
FROM held JOIN last_contact USING (candidate_id)
WHERE last_contact_on <= DATE '2026-06-15'
  AND candidate_id NOT IN (SELECT candidate_id FROM deals WHERE closed_on < DATE '2026-12-16')
QUALIFY row_number() OVER (PARTITION BY candidate_id ORDER BY held_at DESC, interview_id DESC) = 1
