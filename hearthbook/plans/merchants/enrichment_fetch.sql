-- uses: usable_replies
WITH RECURSIVE calls AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at, reply_id) AS call_no,
           reply_id IN (SELECT reply_id FROM usable_replies) AS is_usable,
           (starts_with(reply_text, '[') AND ends_with(reply_text, ']')) IS FALSE AS is_cut_off
    FROM (SELECT DISTINCT * FROM provider_replies)
), states AS (
    SELECT request_id, 0 AS n_calls, 0 AS attempts_used, requested AS names_left,
           NULL::BIGINT AS answer_id
    FROM calls
    WHERE call_no = 1
    UNION ALL
    SELECT request_id, n_calls + 1, attempts_used + if(is_usable OR is_cut_off, 0, 1),
           if(is_cut_off, array_pop_back(names_left), names_left), if(is_usable, reply_id, NULL)
    FROM states JOIN calls USING (request_id)
    WHERE call_no = n_calls + 1 AND answer_id IS NULL AND attempts_used < 3 AND len(names_left) > 0
)
SELECT request_id,
       CASE WHEN answer_id IS NOT NULL THEN 'answered'
            WHEN attempts_used = 3 THEN 'failed'
            WHEN len(names_left) = 0 THEN 'emptied'
            ELSE 'open' END AS status,
       n_calls, attempts_used, names_left, answer_id AS reply_id
FROM states
QUALIFY n_calls = max(n_calls) OVER (PARTITION BY request_id)
