-- with: replies
WITH worded AS (
    SELECT *, list_filter(regexp_split_to_array(coalesce(error, msg, ''), '[ \t\r\n]+'), lambda w: w <> '') AS words
    FROM replies WHERE NOT ok AND NOT transport_failure
)
SELECT phase,
       translate(
           coalesce(array_to_string(list_transform(words, lambda w: if(regexp_matches(w, '[0-9]'), '#', w)), ' '), ''),
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
       ) AS signature,
       count(*) AS replies, count(DISTINCT source_id) AS tills, min(replied_at) AS first_at,
       max(replied_at) AS last_at
FROM worded
GROUP BY 1, 2
