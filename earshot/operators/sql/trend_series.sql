-- The series of the brand, which has a null product_id, and of each watched product.
-- with: brand_trend_series, product_trend_series
SELECT 'brand' AS subject, NULL::BIGINT AS product_id, * FROM brand_trend_series
UNION ALL
SELECT 'product', * FROM product_trend_series
