-- Days of the loaded stats tables whose rows were loaded more than once.
SELECT 'stats_facebook' AS table_name, date, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows
FROM (SELECT *, count(*) AS n FROM stats_facebook GROUP BY ALL) GROUP BY date
UNION ALL
SELECT 'stats_iron_source' AS table_name, date, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows
FROM (SELECT *, count(*) AS n FROM stats_iron_source GROUP BY ALL) GROUP BY date
UNION ALL
SELECT 'stats_digital_turbine' AS table_name, date, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows
FROM (SELECT *, count(*) AS n FROM stats_digital_turbine GROUP BY ALL) GROUP BY date
UNION ALL
SELECT 'stats_pinsight' AS table_name, date, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows
FROM (SELECT *, count(*) AS n FROM stats_pinsight GROUP BY ALL) GROUP BY date
