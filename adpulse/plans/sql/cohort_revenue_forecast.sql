-- Expected 28-day ad revenue per install of young cohorts, by what older cohorts of the edition grew by at each age.
WITH r AS (
  SELECT edition, CAST(dt AS DATE) AS date, standard_ad_revenue AS revenue, installs,
         CASE WHEN regexp_full_match(days_since_install, 'exactly_(0|[1-9][0-9]?)d')
              THEN CAST(regexp_extract(days_since_install, '[0-9]+') AS INT) END AS age
  FROM kpi_segment_daily
), newest AS (SELECT edition, max(date) AS newest FROM r GROUP BY edition),
installs AS (SELECT edition, date, coalesce(sum(installs), 0) AS installs FROM r GROUP BY edition, date),
earned AS (SELECT edition, date - age AS install_date, age, coalesce(sum(revenue), 0) AS revenue FROM r WHERE age <= 27 GROUP BY ALL),
cohort AS (
  SELECT DISTINCT e.edition, e.install_date, i.installs, least(n.newest - e.install_date, 27) AS a
  FROM earned e JOIN installs i ON e.edition IS NOT DISTINCT FROM i.edition AND e.install_date = i.date
  JOIN newest n ON e.edition IS NOT DISTINCT FROM n.edition
), reached AS (
  SELECT c.*, g.n, coalesce(sum(e.revenue), 0) AS r
  FROM cohort c JOIN range(28) g(n) ON g.n <= c.a
  LEFT JOIN earned e ON e.edition IS NOT DISTINCT FROM c.edition AND e.install_date = c.install_date AND e.age <= g.n
  GROUP BY ALL
), f AS (
  SELECT x.edition, x.n, sum(y.r) / nullif(sum(x.r), 0) AS f
  FROM reached x JOIN reached y ON x.edition IS NOT DISTINCT FROM y.edition AND x.install_date = y.install_date AND y.n = x.n + 1
  GROUP BY ALL
), ahead AS (
  SELECT e.edition, g.n, CASE WHEN count(f.f) = 27 - g.n THEN coalesce(product(f.f), 1) END AS p
  FROM newest e CROSS JOIN range(28) g(n) LEFT JOIN f ON f.edition IS NOT DISTINCT FROM e.edition AND f.n >= g.n
  GROUP BY e.edition, g.n
), error AS (
  SELECT x.edition, x.n, sum(abs(x.r * p.p - y.r)) / nullif(sum(y.r), 0) AS error
  FROM reached x JOIN reached y ON x.edition IS NOT DISTINCT FROM y.edition AND x.install_date = y.install_date AND y.n = 27
  JOIN ahead p ON p.edition IS NOT DISTINCT FROM x.edition AND p.n = x.n
  GROUP BY ALL
)
SELECT x.edition, x.install_date, CAST(x.a AS INT) AS age, x.installs, x.r AS revenue_to_date, x.r * p.p AS revenue_28d,
       x.r * p.p / nullif(x.installs, 0) AS ltv_28d, e.error AS backtest_error
FROM reached x JOIN ahead p ON p.edition IS NOT DISTINCT FROM x.edition AND p.n = x.n
LEFT JOIN error e ON e.edition IS NOT DISTINCT FROM x.edition AND e.n = x.n
WHERE x.n = x.a AND x.a < 27
