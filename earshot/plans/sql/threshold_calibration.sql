-- with: trend_series
SELECT subject, product_id, len(rates) AS buckets,
       rates[(95 * buckets + 99) // 100] AS rate_p95,
       rates[(99 * buckets + 99) // 100] AS rate_p99,
       rates[buckets] AS rate_max,
       buckets - list_position(rates, rate_p99) + 1 AS fired_at_p99
FROM (SELECT subject, product_id, list(rate ORDER BY rate) AS rates FROM trend_series GROUP BY ALL)
