-- Return per install to expect from every ad set: its own, as far as its installs back it, and its network's mean.
WITH r AS (
  SELECT date, network, campaign_name, coalesce(adset_name, '-') AS adset_name, spend,
         CASE WHEN regexp_full_match(installs, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN CAST(trim(installs, E' \t\n\r\f') AS DOUBLE) END AS m,
         CASE WHEN regexp_full_match(total_predicted_value, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN CAST(trim(total_predicted_value, E' \t\n\r\f') AS DOUBLE) END * ${ltv_factor} - CAST(spend AS DOUBLE) AS v
  FROM network_funnel
  WHERE date BETWEEN DATE '${day}' - 14 AND DATE '${day}' - 6 AND network IS NOT NULL AND campaign_name IS NOT NULL
), d AS (
  SELECT date, network, campaign_name, adset_name, sum(m) AS m, sum(v) AS v FROM r WHERE m IS NOT NULL AND v IS NOT NULL GROUP BY ALL
), a AS (
  SELECT network, campaign_name, adset_name, sum(m) AS m, sum(v) / sum(m) AS x FROM d GROUP BY ALL HAVING sum(m) > 0
), w AS (
  SELECT a.network, sum(d.m * pow(d.v / d.m - a.x, 2)) AS ss, count(*) AS days FROM d JOIN a USING (network, campaign_name, adset_name)
  WHERE d.m > 0 GROUP BY a.network
), n AS (SELECT network, count(*) AS n, sum(m) AS m, sum(m * m) AS mm, sum(m * x) / sum(m) AS mean FROM a GROUP BY network),
b AS (
  SELECT n.network, n.mean, w.ss / nullif(w.days - n.n, 0) AS v,
         (sum(a.m * pow(a.x - n.mean, 2)) - (n.n - 1) * (w.ss / nullif(w.days - n.n, 0))) / nullif(n.m - n.mm / n.m, 0) AS b
  FROM a JOIN n USING (network) JOIN w USING (network) GROUP BY n.network, n.mean, n.n, n.m, n.mm, w.ss, w.days
), c AS (SELECT a.*, b.mean, coalesce(CASE WHEN b.b > 0 THEN a.m / (a.m + b.v / b.b) END, 0) AS c FROM a JOIN b USING (network))
SELECT network, campaign_name, adset_name, m AS installs, x AS roas, c AS credibility, c * x + (1 - c) * mean AS expected_roas FROM c
