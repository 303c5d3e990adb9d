-- Spend of recent dates once late rows are in, by what older dates of the network grew by after the same delay.
WITH r AS (
  SELECT date, network, coalesce(spend, 0) AS spend, CAST(loaded_at AS DATE) < DATE '${day}' AS known,
         CAST(loaded_at AS DATE) - date AS delay
  FROM network_funnel WHERE date < DATE '${day}'
), d AS (
  SELECT date, network, least(DATE '${day}' - date - 1, ${horizon}) AS a, sum(spend) AS final
  FROM r GROUP BY date, network HAVING bool_or(known)
), s AS (
  SELECT d.date, d.network, d.a, d.final, g.n, coalesce(sum(r.spend), 0) AS s
  FROM d JOIN range(${horizon} + 1) g(n) ON g.n <= d.a
  LEFT JOIN r ON r.known AND r.date = d.date AND r.network IS NOT DISTINCT FROM d.network AND r.delay <= g.n
  GROUP BY ALL
), f AS (
  SELECT x.network, x.n, CAST(sum(y.s) AS DOUBLE) / nullif(CAST(sum(x.s) AS DOUBLE), 0) AS f
  FROM s x JOIN s y ON x.network IS NOT DISTINCT FROM y.network AND x.date = y.date AND y.n = x.n + 1 GROUP BY ALL
)
SELECT s.date, s.network, CAST(s.a AS INT) AS age, CAST(s.s AS DECIMAL(28,2)) AS spend_known,
       CASE WHEN count(f.f) = ${horizon} - s.a THEN CAST(s.s AS DOUBLE) * product(f.f) END AS spend_expected,
       CAST(s.final AS DECIMAL(28,2)) AS spend_final
FROM s LEFT JOIN f ON f.network IS NOT DISTINCT FROM s.network AND f.n >= s.a
WHERE s.n = s.a AND s.a < ${horizon}
GROUP BY s.date, s.network, s.a, s.s, s.final
