-- Rows per ordered split plus a total row with a null split.
WITH r AS (
  SELECT line_id, row_number() OVER (ORDER BY line_id) AS pos, count(*) OVER () AS n FROM study_entries
), s AS (
  SELECT CASE WHEN pos <= floor(0.6::DOUBLE * n) THEN 'train'
              WHEN pos <= floor(0.6::DOUBLE * n) + floor(0.2::DOUBLE * n) THEN 'eval'
              ELSE 'serving' END AS split
  FROM r
)
SELECT split, count(*) AS rows FROM s GROUP BY ROLLUP (split)
