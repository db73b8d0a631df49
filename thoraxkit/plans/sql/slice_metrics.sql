-- Macro precision, recall, F1 and cell accuracy per gender and age-group slice at p > 0.5.
WITH entries AS (
  -- Stored images: listed in a well-formed manifest whose entry hash is a stored object;
  -- per trimmed key the first metadata line; label vector null when a name is unknown.
  WITH man AS (
    SELECT unnest(from_json(body, '[{"md5":"VARCHAR","relpath":"VARCHAR"}]'), recursive := true)
    FROM manifest_objects WHERE json_valid(body) AND json_type(body) = 'ARRAY'
  ), stored AS (
    SELECT DISTINCT relpath AS image_index FROM man WHERE md5 IN (SELECT object_md5 FROM image_objects)
  ), first_line AS (
    SELECT * FROM (
      SELECT regexp_replace(image_index, '^\s+|\s+$', '', 'g') AS image_index, finding_labels, patient_gender,
             patient_age, row_number() OVER (PARTITION BY regexp_replace(image_index, '^\s+|\s+$', '', 'g') ORDER BY line_id) AS rn
      FROM study_entries
    ) WHERE rn = 1 AND image_index IN (SELECT image_index FROM stored)
  ), named AS (
    SELECT image_index, patient_gender, patient_age,
           list_filter(list_transform(string_split(finding_labels, '|'), lambda x: regexp_replace(x, '^[ \t]+|[ \t]+$', '', 'g')), lambda x: x <> '') AS names
    FROM first_line
  )
  SELECT image_index, patient_gender, patient_age,
         CASE WHEN names IS NULL OR len(list_filter(names, lambda x: NOT list_contains(['No Finding', 'Atelectasis', 'Cardiomegaly', 'Effusion', 'Infiltration', 'Mass', 'Nodule', 'Pneumonia', 'Pneumothorax', 'Consolidation', 'Edema', 'Emphysema', 'Fibrosis', 'Pleural_Thickening', 'Hernia'], x))) > 0 THEN NULL
              ELSE list_transform(['No Finding', 'Atelectasis', 'Cardiomegaly', 'Effusion', 'Infiltration', 'Mass', 'Nodule', 'Pneumonia', 'Pneumothorax', 'Consolidation', 'Edema', 'Emphysema', 'Fibrosis', 'Pleural_Thickening', 'Hernia'], lambda v: CASE WHEN list_contains(names, v) THEN 1 ELSE 0 END) END AS label_vec
  FROM named
), scores AS (
  -- Latest scoring per image of the current model version.
  SELECT image_index, logits FROM (
    SELECT image_index, logits, row_number() OVER (PARTITION BY image_index ORDER BY scored_at DESC) AS rn
    FROM model_scores WHERE model_version = 'v20260415_093000'
  ) WHERE rn = 1
), scored AS (
  SELECT s.image_index, s.logits, e.label_vec, e.patient_gender, e.patient_age
  FROM scores s JOIN entries e USING (image_index)
  WHERE e.label_vec IS NOT NULL AND len(list_filter(s.logits, lambda x: isnan(x))) = 0
), demo AS (
  SELECT image_index, logits, label_vec,
         CASE WHEN upper(regexp_replace(patient_gender, '^\s+|\s+$', '', 'g')) IN ('M', 'F')
              THEN upper(regexp_replace(patient_gender, '^\s+|\s+$', '', 'g')) END AS gender,
         CASE WHEN regexp_full_match(regexp_replace(patient_age, '^\s+|\s+$', '', 'g'), '-?[0-9]+')
              THEN TRY_CAST(regexp_replace(patient_age, '^\s+|\s+$', '', 'g') AS INTEGER) END AS age
  FROM scored
), kept AS (
  SELECT * FROM demo WHERE gender IS NOT NULL AND age BETWEEN 0 AND 100
), z AS (
  SELECT k.*, (age - m.mean) / CASE WHEN m.sd = 0 OR m.sd IS NULL THEN 1.0 ELSE m.sd END AS age_z
  FROM kept k, (SELECT avg(age) AS mean, stddev_pop(age) AS sd FROM kept) m
), grouped AS (
  SELECT *, CASE WHEN age_z <= -1 THEN 'Younger' WHEN age_z <= 0 THEN 'Middle-Aged' WHEN age_z <= 1 THEN 'Older' ELSE 'Senior' END AS age_group
  FROM z
), cells AS (
  SELECT gender, age_group, image_index, i - 1 AS label_id, label_vec[i] AS y,
         CASE WHEN 1.0::DOUBLE / (1.0::DOUBLE + exp(-logits[i])) > 0.5::DOUBLE THEN 1 ELSE 0 END AS p
  FROM grouped, range(1, 16) t(i)
), per_label AS (
  SELECT gender, age_group, label_id, count(*) AS n,
         sum(y * p) AS tp, sum((1 - y) * p) AS fp, sum(y * (1 - p)) AS fn, sum((1 - y) * (1 - p)) AS tn
  FROM cells GROUP BY gender, age_group, label_id
)
SELECT gender, age_group, max(n) AS n,
       sum(CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END) / 15.0 AS precision,
       sum(CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END) / 15.0 AS recall,
       sum(CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END) / 15.0 AS f1,
       sum(tp + tn)::DOUBLE / (15 * max(n)) AS accuracy
FROM per_label GROUP BY gender, age_group
