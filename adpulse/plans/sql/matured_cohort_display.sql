-- The matured cohort as display text.
WITH g AS (
  SELECT network,
         CAST(sum(spend) AS DECIMAL(28,2)) AS spend,
         CAST(sum(CAST(trim(installs) AS BIGINT)) AS BIGINT) AS installs,
         CAST(sum(CAST(trim(d7_retained) AS BIGINT)) AS BIGINT) AS d7_retained,
         sum(CAST(CAST(trim(total_predicted_value) AS FLOAT) AS DOUBLE)) AS tpv
  FROM network_funnel
  WHERE date BETWEEN DATE '${day}' - 25 AND DATE '${day}' - 8
  GROUP BY network
), m AS (
  SELECT network, spend, installs,
         CAST(spend AS DOUBLE) / NULLIF(installs, 0) AS cpi,
         tpv * ${ltv_factor} / NULLIF(installs, 0) AS ultv,
         tpv * ${ltv_factor} / NULLIF(installs, 0) - CAST(spend AS DOUBLE) / NULLIF(installs, 0) AS roas,
         CAST(d7_retained AS DOUBLE) / NULLIF(installs, 0) AS d7_rr,
         CAST(spend AS DOUBLE) / NULLIF(d7_retained, 0) AS cpd7
  FROM g
)
SELECT network,
       '$' || format('{:,.2f}', CAST(spend AS DOUBLE)) AS spend,
       format('{:,}', installs) AS installs,
       '$' || format('{:,.2f}', cpi) AS cpi,
       '$' || format('{:,.2f}', ultv) AS ultv,
       '$' || format('{:,.2f}', roas) AS roas,
       format('{:.2f}', d7_rr * 100) || '%' AS d7_rr,
       '$' || format('{:,.2f}', cpd7) AS cpd7
FROM m ORDER BY m.spend DESC NULLS LAST, network NULLS FIRST
