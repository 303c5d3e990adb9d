-- Price and mix effects of ad sets on the day's change in cost per install, added up by campaign, network and in total.
WITH r AS (
  SELECT network, campaign_name, coalesce(adset_name, '-') AS adset_name, date = DATE '${day}' AS today, coalesce(CAST(spend AS DOUBLE), 0) AS s,
         coalesce(CASE WHEN regexp_full_match(installs, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                       THEN CAST(trim(installs, E' \t\n\r\f') AS DOUBLE) END, 0) AS i
  FROM network_funnel
  WHERE date BETWEEN DATE '${day}' - 1 AND DATE '${day}' AND network IS NOT NULL AND campaign_name IS NOT NULL
), a AS (
  SELECT network, campaign_name, adset_name,
         coalesce(sum(s) FILTER (NOT today), 0) AS s0, coalesce(sum(s) FILTER (today), 0) AS s1,
         coalesce(sum(i) FILTER (NOT today), 0) AS i0, coalesce(sum(i) FILTER (today), 0) AS i1
  FROM r GROUP BY ALL
), t AS (SELECT sum(s0) AS s0, sum(s1) AS s1, sum(i0) AS i0, sum(i1) AS i1 FROM a),
e AS (
  SELECT a.*, a.s1 / t.i1 - a.s0 / t.i0 - (a.i1 / t.i1 - a.i0 / t.i0) * t.s0 / t.i0 AS effect,
         CASE WHEN a.i0 > 0 AND a.i1 > 0 THEN (a.i0 / t.i0 + a.i1 / t.i1) / 2 * (a.s1 / a.i1 - a.s0 / a.i0) ELSE 0 END AS price
  FROM a, t WHERE t.i0 > 0 AND t.i1 > 0
)
SELECT CASE grouping(network, campaign_name, adset_name) WHEN 0 THEN 'adset' WHEN 1 THEN 'campaign' WHEN 3 THEN 'network' ELSE 'total' END AS level,
       network, campaign_name, adset_name, CASE WHEN sum(i0) > 0 THEN sum(s0) / sum(i0) END AS cpi_prev,
       CASE WHEN sum(i1) > 0 THEN sum(s1) / sum(i1) END AS cpi_curr,
       sum(price) AS price_effect, sum(effect - price) AS mix_effect
FROM e GROUP BY ROLLUP (network, campaign_name, adset_name)
