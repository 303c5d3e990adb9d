-- The matured cohort for every run date in [start, end].
WITH runs AS (
  SELECT CAST(d AS DATE) AS run_date FROM generate_series(DATE '${start}', DATE '${end}', INTERVAL 1 DAY) s(d)
), g AS (
  SELECT run_date, network,
         CAST(sum(spend) AS DECIMAL(28,2)) AS spend,
         CAST(sum(CAST(trim(installs) AS BIGINT)) AS BIGINT) AS installs,
         CAST(sum(CAST(trim(d7_retained) AS BIGINT)) AS BIGINT) AS d7_retained,
         sum(CAST(CAST(trim(total_predicted_value) AS FLOAT) AS DOUBLE)) AS total_predicted_value
  FROM runs JOIN network_funnel f ON f.date BETWEEN run_date - 25 AND run_date - 8
  GROUP BY run_date, network
)
SELECT run_date, network, spend, installs, d7_retained, total_predicted_value,
       CAST(spend AS DOUBLE) / NULLIF(installs, 0) AS cpi,
       total_predicted_value * ${ltv_factor} / NULLIF(installs, 0) AS ultv,
       total_predicted_value * ${ltv_factor} / NULLIF(installs, 0) - CAST(spend AS DOUBLE) / NULLIF(installs, 0) AS roas,
       CAST(d7_retained AS DOUBLE) / NULLIF(installs, 0) AS d7_rr,
       CAST(spend AS DOUBLE) / NULLIF(d7_retained, 0) AS cpd7
FROM g
