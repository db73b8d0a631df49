-- Per patient over the latest line per image: studies, follow-up range,
-- studies with a finding other than No Finding, distinct normalized genders.
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY regexp_replace(image_index, '^\s+|\s+$', '', 'g') ORDER BY line_id DESC) AS rn
    FROM study_entries
  ) WHERE rn = 1
), l AS (
  SELECT patient_id, follow_up, patient_gender,
         list_filter(list_transform(string_split(finding_labels, '|'), lambda x: regexp_replace(x, '^[ \t]+|[ \t]+$', '', 'g')), lambda x: x <> '') AS labels
  FROM s
)
SELECT patient_id,
       count(*) AS studies,
       min(follow_up) AS first_follow_up,
       max(follow_up) AS last_follow_up,
       count(*) FILTER (WHERE len(list_filter(labels, lambda x: list_contains(
         ['Atelectasis', 'Cardiomegaly', 'Effusion', 'Infiltration', 'Mass', 'Nodule', 'Pneumonia', 'Pneumothorax',
          'Consolidation', 'Edema', 'Emphysema', 'Fibrosis', 'Pleural_Thickening', 'Hernia'], x))) > 0) AS abnormal,
       count(DISTINCT upper(regexp_replace(patient_gender, '^\s+|\s+$', '', 'g'))) AS genders
FROM l
GROUP BY patient_id
