-- Best and worst ad-set lists as display text.
WITH r AS (
  SELECT network, campaign_name, coalesce(adset_name, '-') AS adset_name, spend,
         CASE WHEN regexp_full_match(installs, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(installs, E' \t\n\r\f') AS DOUBLE) END AS inst,
         CASE WHEN regexp_full_match(total_predicted_value, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(total_predicted_value, E' \t\n\r\f') AS DOUBLE) END AS pv
  FROM network_funnel
  WHERE date BETWEEN DATE '${day}' - 14 AND DATE '${day}' - 6 AND network IS NOT NULL AND campaign_name IS NOT NULL
), g AS (
  SELECT network, campaign_name, adset_name,
         CAST(coalesce(sum(spend), 0) AS DECIMAL(28,2)) AS spend,
         coalesce(sum(inst), 0) AS installs,
         coalesce(sum(pv), 0) AS predicted_value
  FROM r GROUP BY network, campaign_name, adset_name
), m AS (
  SELECT network, campaign_name, adset_name, spend, installs, predicted_value,
         CAST(spend AS DOUBLE) / NULLIF(installs, 0) AS cpi,
         predicted_value * ${ltv_factor} / NULLIF(installs, 0) AS ultv,
         predicted_value * ${ltv_factor} / NULLIF(installs, 0) - CAST(spend AS DOUBLE) / NULLIF(installs, 0) AS roas
  FROM g
)
, best AS (
  SELECT 'best' AS ranking, CAST(row_number() OVER (ORDER BY roas DESC, network, campaign_name, adset_name) AS INTEGER) AS rank, *
  FROM m WHERE installs > ${min_installs}
), worst AS (
  SELECT 'worst' AS ranking, CAST(row_number() OVER (ORDER BY roas ASC, network, campaign_name, adset_name) AS INTEGER) AS rank, *
  FROM m WHERE installs > ${min_installs}
), both_lists AS (
  SELECT * FROM best WHERE rank <= ${k} UNION ALL SELECT * FROM worst WHERE rank <= ${k}
)
SELECT ranking, rank, network, campaign_name, adset_name,
       '$' || format('{:,.2f}', CAST(spend AS DOUBLE)) AS spend,
       '$' || format('{:,.2f}', cpi) AS cpi,
       '$' || format('{:,.2f}', ultv) AS ultv,
       '$' || format('{:,.2f}', roas) AS roas
FROM both_lists ORDER BY ranking, rank
