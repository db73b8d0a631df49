-- Mean binary cross-entropy from logits over all label cells.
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
), cells AS (
  SELECT r.image_index, i - 1 AS label_id, r.label_vec[i] AS y, r.logits[i] AS x,
         CASE WHEN 1.0::DOUBLE / (1.0::DOUBLE + exp(-r.logits[i])) >= 0.3::DOUBLE THEN 1 ELSE 0 END AS p
  FROM scored r, range(1, 16) t(i)
)
SELECT (SELECT count(*) FROM scored) AS n,
       (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE sum(greatest(x, 0.0) - x * y + ln(1.0 + exp(-abs(x)))) / count(*) END FROM cells) AS loss
