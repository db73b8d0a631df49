-- Latest scoring per (image, model version) with the number of scorings.
SELECT image_index, model_version, logits, scored_at, rescored FROM (
  SELECT *, row_number() OVER (PARTITION BY image_index, model_version ORDER BY scored_at DESC) AS rn,
         count(*) OVER (PARTITION BY image_index, model_version) AS rescored
  FROM model_scores
) WHERE rn = 1
