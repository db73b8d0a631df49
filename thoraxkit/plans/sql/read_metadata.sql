-- Every metadata line with its key trimmed and the text columns unchanged.
SELECT line_id, regexp_replace(image_index, '^\s+|\s+$', '', 'g') AS image_index,
       finding_labels, patient_gender, patient_age
FROM study_entries
