-- Matured install cohort (D-25 .. D-8) economics per network; strict casts.
WITH g AS (
  SELECT network,
         CAST(sum(spend) AS DECIMAL(28,2)) AS spend,
         CAST(sum(CAST(trim(installs) AS BIGINT)) AS BIGINT) AS installs,
         CAST(sum(CAST(trim(d7_retained) AS BIGINT)) AS BIGINT) AS d7_retained,
         sum(CAST(CAST(trim(total_predicted_value) AS FLOAT) AS DOUBLE)) AS total_predicted_value
  FROM network_funnel
  WHERE date BETWEEN DATE '${day}' - 25 AND DATE '${day}' - 8
  GROUP BY network
)
SELECT network, spend, installs, d7_retained, total_predicted_value,
       CAST(spend AS DOUBLE) / NULLIF(installs, 0) AS cpi,
       total_predicted_value * ${ltv_factor} / NULLIF(installs, 0) AS ultv,
       total_predicted_value * ${ltv_factor} / NULLIF(installs, 0) - CAST(spend AS DOUBLE) / NULLIF(installs, 0) AS roas,
       CAST(d7_retained AS DOUBLE) / NULLIF(installs, 0) AS d7_rr,
       CAST(spend AS DOUBLE) / NULLIF(d7_retained, 0) AS cpd7
FROM g ORDER BY spend DESC NULLS LAST, network NULLS FIRST
