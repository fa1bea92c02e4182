-- proposal_current_state: each proposal's row with the greatest updated_at.
SELECT proposal_id, matching_id, response_id, matcher_id, ownership, decision, decided_at, client_status,
       client_status_at, updated_at
FROM proposals QUALIFY row_number() OVER (PARTITION BY proposal_id ORDER BY updated_at DESC) = 1
