-- The network overview for every run date in [start, end].
WITH r AS (
  SELECT date, network, spend,
         CASE WHEN regexp_full_match(installs, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN CAST(trim(installs, E' \t\n\r\f') AS DOUBLE) END AS inst
  FROM network_funnel
  WHERE date BETWEEN DATE '${start}' AND DATE '${end}' AND network IS NOT NULL
), per AS (
  SELECT date, network, CAST(coalesce(sum(spend), 0) AS DECIMAL(28,2)) AS spend,
         coalesce(sum(inst), 0) AS installs
  FROM r GROUP BY date, network
), t AS (
  SELECT date, network, spend, installs FROM per
  UNION ALL
  SELECT date, 'Total', CAST(sum(spend) AS DECIMAL(28,2)), sum(installs) FROM per GROUP BY date
)
SELECT date AS run_date, network, spend, CAST(trunc(installs) AS BIGINT) AS installs, CAST(spend AS DOUBLE) / NULLIF(t.installs, 0) AS cpi FROM t
