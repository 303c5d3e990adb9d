-- The fifteen-day KPI table for every run date in [start, end].
WITH runs AS (
  SELECT CAST(d AS DATE) AS run_date FROM generate_series(DATE '${start}', DATE '${end}', INTERVAL 1 DAY) s(d)
), d AS (
  SELECT CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) AS date,
         CAST(sum(CASE WHEN fq28_segment IN ('Medium', 'Heavy') THEN four_wau ELSE 0 END) AS BIGINT) AS mhu,
         CAST(sum(four_wau) AS BIGINT) AS dau_28,
         CAST(sum(CASE WHEN fq28_segment IN ('Medium', 'Heavy') THEN dau ELSE 0 END) AS BIGINT) AS mhdau,
         CAST(sum(dau) AS BIGINT) AS dau,
         CAST(sum(installs) AS BIGINT) AS installs
  FROM kpi_segment_daily WHERE edition = '${edition}' GROUP BY 1
)
SELECT run_date, date, mhu, dau_28, mhdau, dau, installs
FROM runs JOIN d ON d.date BETWEEN run_date - 14 AND run_date
