-- Medium and Heavy users aged exactly 27 days, credited back to their install date.
SELECT CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) - 27 AS install_date,
       CAST(coalesce(sum(CASE WHEN fq28_segment IN ('Medium', 'Heavy') AND days_since_install = 'exactly_27d'
                              THEN four_wau ELSE 0 END), 0) AS BIGINT) AS mhu_installs
FROM kpi_segment_daily WHERE edition = '${edition}'
GROUP BY 1 ORDER BY 1
