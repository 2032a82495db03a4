-- uses: statistics_rows, named_players
-- All statistics rows with their details filled, before any is dropped.
WITH profiles AS (
    SELECT player, country_of_birth, country_of_citizenship,
        CASE WHEN regexp_full_match(date_of_birth, '\d{4}-\d{2}-\d{2}') AND date_of_birth >= '0001'
        THEN year(try_cast(date_of_birth AS DATE)) END AS year_of_birth
    FROM named_players
    QUALIFY row_number() OVER (PARTITION BY player ORDER BY player_id) = 1
), filled AS (
    SELECT s.* REPLACE (
        coalesce(nation, country_of_citizenship, country_of_birth) AS nation,
        coalesce(country, country_of_birth) AS country,
        CASE
            WHEN born IS NULL THEN year_of_birth
            WHEN regexp_full_match(born, ' *[+-]?\d+(\.\d+)? *') THEN try_cast(born AS DOUBLE)
        END AS born)
    FROM statistics_rows s LEFT JOIN profiles USING (player)
), learned AS (
    SELECT country, continent AS learned_continent
    FROM filled
    WHERE continent IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY table_no DESC, row_order DESC) = 1
)
SELECT table_name, row_order, player, season, squad, comp, nation, country,
    coalesce(continent, learned_continent) AS continent, born, coalesce(age, season - born) AS age
FROM filled LEFT JOIN learned USING (country)
