-- The players with their full name, and with the stricter one that a valuation needs.
SELECT *,
    regexp_replace(concat(first_name, ' ', last_name), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS player,
    CASE WHEN last_name IS NOT NULL THEN player END AS valued_name
FROM players
