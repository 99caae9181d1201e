-- Respondents, employed respondents and lift per skill; equal ids are one respondent.
WITH people AS (
  SELECT row_num, Employed, HaveWorkedWith FROM survey_source
  QUALIFY coalesce(id, '') = '' OR row_number() OVER (PARTITION BY id ORDER BY row_num) = 1
), counted AS (
  SELECT row_num, CAST(Employed AS BIGINT) AS e, HaveWorkedWith FROM people WHERE Employed IN ('0', '1')
), pairs AS (
  SELECT DISTINCT row_num, e, trim(s.piece, ' ') AS skill FROM counted, unnest(string_split(HaveWorkedWith, ';')) AS s(piece)
  WHERE trim(s.piece, ' ') <> ''
)
SELECT skill, count(*) AS respondents, CAST(sum(e) AS BIGINT) AS employed, sum(e) / count(*) AS employed_share,
       sum(e) / count(*) / nullif((SELECT avg(e) FROM counted), 0) AS lift
FROM pairs GROUP BY skill
