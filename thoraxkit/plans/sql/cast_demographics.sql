-- Integer age when the trimmed text is an optional minus and digits; M/F gender.
WITH t AS (
  SELECT line_id,
         regexp_replace(patient_age, '^\s+|\s+$', '', 'g') AS a,
         upper(regexp_replace(patient_gender, '^\s+|\s+$', '', 'g')) AS g
  FROM study_entries
), c AS (
  SELECT line_id,
         CASE WHEN regexp_full_match(a, '-?[0-9]+') THEN TRY_CAST(a AS INTEGER) END AS age,
         CASE WHEN g IN ('M', 'F') THEN g END AS gender
  FROM t
)
SELECT line_id, age, gender, age IS NOT NULL AS age_ok, gender IS NOT NULL AS gender_ok FROM c
