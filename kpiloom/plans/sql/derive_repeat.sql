-- derive_repeat: new / repeat / follow-up of each held interview from the candidate's history.
WITH held AS (SELECT DISTINCT ON (interview_id) * FROM interviews WHERE held_at IS NOT NULL),
firsts AS (
    SELECT candidate_id, interview_id AS first_interview_id, held_at AS first_at, interviewer_id AS first_by
    FROM held QUALIFY row_number() OVER (PARTITION BY candidate_id ORDER BY held_at, interview_id) = 1
)
SELECT h.interview_id, h.candidate_id, f.first_interview_id,
       CASE WHEN h.kind = 1 THEN 'new' WHEN h.kind = 2 THEN 'repeat'
            WHEN h.interview_id = f.first_interview_id THEN 'new'
            WHEN h.held_at >= f.first_at + INTERVAL 6 MONTH OR h.interviewer_id IS DISTINCT FROM f.first_by THEN 'repeat'
            ELSE 'follow_up' END AS derived
FROM held h JOIN firsts f USING (candidate_id)
