-- Per trimmed key, the line from the latest file name, then the largest line_id.
SELECT image_index, source_file, line_id, finding_labels FROM (
  SELECT regexp_replace(image_index, '^\s+|\s+$', '', 'g') AS image_index, source_file, line_id, finding_labels,
         row_number() OVER (PARTITION BY regexp_replace(image_index, '^\s+|\s+$', '', 'g')
                            ORDER BY source_file DESC, line_id DESC) AS rn
  FROM study_entries
) WHERE rn = 1
