-- Per extraction month and embedding dimension: cells, mean, population deviation and shift against the first month.
WITH cells AS (
  SELECT strftime(date_trunc('month', extracted_at), '%Y-%m') AS period,
         generate_subscripts(embedding, 1) - 1 AS dim, unnest(embedding) AS value
  FROM image_embeddings WHERE embedding IS NOT NULL
), stats AS (
  SELECT period, dim, count(value) AS n, avg(value::DOUBLE) AS mean, stddev_pop(value::DOUBLE) AS std
  FROM cells GROUP BY period, dim
), base AS (
  SELECT dim, arg_min(mean, period) AS m0, arg_min(std, period) AS s0 FROM stats GROUP BY dim
)
SELECT period, dim::INTEGER AS dim, n, mean, std,
       CASE WHEN s0 IS NOT NULL AND s0 <> 0 THEN (mean - m0) / s0 END AS mean_shift,
       CASE WHEN s0 IS NOT NULL AND s0 <> 0 THEN std / s0 END AS std_ratio
FROM stats JOIN base USING (dim)
