-- uses: dated_valuations
-- The valuations of the five major leagues since 2018.
SELECT * FROM dated_valuations WHERE season >= 2018 AND competition_name IS NOT NULL
