-- Yesterday's spend, installs (lenient, truncated) and cpi per network, then a Total row.
WITH r AS (
  SELECT network, spend,
         CASE WHEN regexp_full_match(installs, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN CAST(trim(installs, E' \t\n\r\f') AS DOUBLE) END AS inst
  FROM network_funnel
  WHERE date = DATE '${day}' AND network IS NOT NULL
), per AS (
  SELECT network, CAST(coalesce(sum(spend), 0) AS DECIMAL(28,2)) AS spend,
         coalesce(sum(inst), 0) AS installs
  FROM r GROUP BY network
), t AS (
  SELECT network, spend, installs, 0 AS is_total FROM per
  UNION ALL
  SELECT 'Total', CAST(sum(spend) AS DECIMAL(28,2)), sum(installs), 1 FROM per HAVING count(*) > 0
)
SELECT network, spend, CAST(trunc(installs) AS BIGINT) AS installs, CAST(spend AS DOUBLE) / NULLIF(t.installs, 0) AS cpi
FROM t ORDER BY is_total, spend DESC, network
