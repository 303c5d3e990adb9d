-- Daily revenue per active user and per Medium-and-Heavy active user, per edition.
WITH g AS (
  SELECT CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) AS date, edition,
         CAST(sum(standard_ad_revenue) AS DOUBLE) AS revenue,
         CAST(sum(dau) AS BIGINT) AS dau,
         CAST(sum(CASE WHEN fq28_segment IN ('Medium', 'Heavy') THEN standard_ad_revenue ELSE 0 END) AS DOUBLE) AS mh_revenue,
         CAST(sum(CASE WHEN fq28_segment IN ('Medium', 'Heavy') THEN dau ELSE 0 END) AS BIGINT) AS mhdau
  FROM kpi_segment_daily GROUP BY 1, 2
)
SELECT date, edition, revenue, dau, mh_revenue, mhdau,
       CAST(round(CAST(CAST(revenue / NULLIF(dau, 0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS arpdau,
       CAST(round(CAST(CAST(mh_revenue / NULLIF(mhdau, 0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS arpmhdau
FROM g
