-- Per label over pairs of a patient's consecutive follow-ups: carried, persisted, new onset and their rates.
WITH studies AS (
  SELECT * FROM (
    SELECT regexp_replace(image_index, '^\s+|\s+$', '', 'g') AS image_index, patient_id, follow_up, line_id, finding_labels,
           row_number() OVER (PARTITION BY regexp_replace(image_index, '^\s+|\s+$', '', 'g') ORDER BY line_id DESC) AS rn
    FROM study_entries
  ) WHERE rn = 1
), visits AS (
  SELECT * FROM (
    SELECT patient_id, follow_up,
           list_filter(list_transform(string_split(finding_labels, '|'), lambda x: regexp_replace(x, '^[ \t]+|[ \t]+$', '', 'g')), lambda x: x <> '') AS names,
           row_number() OVER (PARTITION BY patient_id, follow_up ORDER BY line_id DESC) AS rn
    FROM studies WHERE finding_labels IS NOT NULL
  ) WHERE rn = 1
), vocab AS (
  SELECT i - 1 AS label_id,
         ['No Finding', 'Atelectasis', 'Cardiomegaly', 'Effusion', 'Infiltration', 'Mass', 'Nodule', 'Pneumonia', 'Pneumothorax', 'Consolidation', 'Edema', 'Emphysema', 'Fibrosis', 'Pleural_Thickening', 'Hernia'][i] AS label
  FROM range(1, 16) t(i)
), cells AS (
  SELECT v.label_id, v.label,
         CASE WHEN list_contains(a.names, v.label) THEN 1 ELSE 0 END AS a,
         CASE WHEN list_contains(b.names, v.label) THEN 1 ELSE 0 END AS b
  FROM visits a JOIN visits b ON a.patient_id = b.patient_id AND b.follow_up = a.follow_up + 1, vocab v
), counts AS (
  SELECT label, count(*) AS pairs, sum(a) AS carried, sum(a * b) AS persisted, sum((1 - a) * b) AS onset
  FROM cells GROUP BY label
)
SELECT label, pairs, carried::BIGINT AS carried, persisted::BIGINT AS persisted, onset::BIGINT AS onset,
       CASE WHEN carried > 0 THEN persisted::DOUBLE / carried END AS persistence,
       CASE WHEN pairs - carried > 0 THEN onset::DOUBLE / (pairs - carried) END AS onset_rate
FROM counts
