-- uses: penetration_buckets
SELECT CAST(date_trunc('month', data_dt) AS DATE) AS month, flm_name, count(*) AS baskets,
       count(*) FILTER (activation_bucket = '1p') AS baskets_1p,
       count(*) FILTER (activation_bucket = '2p') AS baskets_2p,
       count(*) FILTER (activation_bucket = '3p') AS baskets_3p,
       count(*) FILTER (activation_bucket = '4p') AS baskets_4p,
       count(*) FILTER (activation_bucket = 'Other') AS baskets_other,
       (baskets_2p + baskets_3p + baskets_4p) / nullif(baskets - baskets_other, 0) AS multi_play_rate,
       sum(product_count) / nullif(baskets - baskets_other, 0) AS products_per_basket
FROM penetration_buckets
GROUP BY month, flm_name
