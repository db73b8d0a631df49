-- The last metadata line (largest line_id) per whitespace-trimmed image key.
SELECT line_id, image_index, finding_labels, patient_id, patient_age, patient_gender
FROM (
  SELECT line_id,
         regexp_replace(image_index, '^\s+|\s+$', '', 'g') AS image_index,
         finding_labels, patient_id, patient_age, patient_gender,
         row_number() OVER (PARTITION BY regexp_replace(image_index, '^\s+|\s+$', '', 'g') ORDER BY line_id DESC) AS rn
  FROM study_entries
)
WHERE rn = 1
