-- The fifteen-day funnel extract without one network family and some campaigns.
SELECT * FROM network_funnel
WHERE date BETWEEN DATE '${day}' - 14 AND DATE '${day}'
  AND NOT contains(network, '${network_text}')
  AND (campaign_name IS NULL OR campaign_name NOT IN (${exclude_campaigns}))
