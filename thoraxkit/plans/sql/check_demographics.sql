-- One row per line and demographic finding.
WITH c AS (
  SELECT line_id, patient_gender, patient_age,
         CASE WHEN regexp_full_match(regexp_replace(patient_age, '^\s+|\s+$', '', 'g'), '-?[0-9]+')
              THEN TRY_CAST(regexp_replace(patient_age, '^\s+|\s+$', '', 'g') AS INTEGER) END AS age
  FROM study_entries
)
SELECT line_id, 'missing_gender' AS "check", NULL::VARCHAR AS value FROM c WHERE patient_gender IS NULL
UNION ALL
SELECT line_id, 'missing_age', NULL::VARCHAR FROM c WHERE patient_age IS NULL
UNION ALL
SELECT line_id, 'unparsable_age', patient_age FROM c WHERE patient_age IS NOT NULL AND age IS NULL
UNION ALL
SELECT line_id, 'age_out_of_range', patient_age FROM c WHERE age < 0 OR age > 100
