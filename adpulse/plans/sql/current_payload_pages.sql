-- The pages of the newest fetch of each (network, account, report_date), each page once.
WITH latest AS (
  SELECT network, account, report_date, max(fetched_at) AS fetched_at FROM report_payloads GROUP BY ALL
), winners AS (
  SELECT min(p.delivery_id) AS delivery_id
  FROM report_payloads p JOIN latest l USING (network, account, report_date, fetched_at)
  GROUP BY p.network, p.account, p.report_date, p.fetched_at, p.page
)
SELECT p.delivery_id, network, account, report_date, page, fetched_at, body
FROM report_payloads p JOIN winners w ON p.delivery_id = w.delivery_id
