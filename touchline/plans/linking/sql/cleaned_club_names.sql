-- Club and squad names without their filler words, each with its id or its first row.
SELECT source, id, trim(regexp_replace(array_to_string(list_filter(
        regexp_extract_all(name, '(?s)[\pL\pN_]+|.'),
        lambda piece: lower(piece) NOT IN ('club', 'fc', 'sc', 'associazione', 'sportiva', 'de', 'royal')
    ), ''), '[\s\v\x85\pZ]+', ' ', 'g'), ' ') AS cleaned
FROM (
    SELECT 'club' AS source, club_id AS id, name FROM clubs
    UNION ALL
    SELECT 'squad', min(row_order), squad FROM player_possession GROUP BY squad
)
