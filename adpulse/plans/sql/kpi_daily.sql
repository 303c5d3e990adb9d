-- Daily engagement KPIs for one edition over D-14 .. D, newest first.
SELECT CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) AS date,
       CAST(sum(CASE WHEN fq28_segment IN ('Medium', 'Heavy') THEN four_wau ELSE 0 END) AS BIGINT) AS mhu,
       CAST(sum(four_wau) AS BIGINT) AS dau_28,
       CAST(sum(CASE WHEN fq28_segment IN ('Medium', 'Heavy') THEN dau ELSE 0 END) AS BIGINT) AS mhdau,
       CAST(sum(dau) AS BIGINT) AS dau,
       CAST(sum(installs) AS BIGINT) AS installs
FROM kpi_segment_daily
WHERE edition = '${edition}'
  AND CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) BETWEEN DATE '${day}' - 14 AND DATE '${day}'
GROUP BY 1 ORDER BY 1 DESC
