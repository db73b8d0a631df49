-- Unshuffled split by line_id: floor(0.6 N) train, floor(0.2 N) eval, the rest serving (double precision).
WITH r AS (
  SELECT line_id, row_number() OVER (ORDER BY line_id) AS pos, count(*) OVER () AS n FROM study_entries
)
SELECT line_id,
       CASE WHEN pos <= floor(0.6::DOUBLE * n) THEN 'train'
            WHEN pos <= floor(0.6::DOUBLE * n) + floor(0.2::DOUBLE * n) THEN 'eval'
            ELSE 'serving' END AS split
FROM r
