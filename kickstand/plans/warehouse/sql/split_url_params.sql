WITH requests AS (
    SELECT DISTINCT request_id, string_split(url, '?') AS halves, string_split(halves[2], '&') AS pieces,
           (len(halves) = 2 AND list_bool_and([contains(piece, '=') FOR piece IN pieces])) IS TRUE AS valid
    FROM bot_requests
), given AS (
    SELECT request_id, halves[1] AS root, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM requests WHERE valid
)
SELECT request_id, true AS valid, root, split_part(piece, '=', 1) AS param_name,
       substr(piece, strpos(piece, '=') + 1) AS param_value
FROM given
QUALIFY place = max(place) OVER (PARTITION BY request_id, param_name)
UNION ALL
SELECT request_id, false, NULL, NULL, NULL FROM requests WHERE NOT valid
