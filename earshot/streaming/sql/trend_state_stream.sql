-- with: trend_series
SELECT subject, product_id, sum(mentions)::BIGINT AS total, count(*) AS buckets,
       arg_max(curr_avg, moment) AS running_mean, arg_max(rate, moment) AS rate,
       max(moment) AS moment
FROM trend_series
GROUP BY subject, product_id
