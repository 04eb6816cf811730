-- uses: active_orders, custom_fields_wide, order_year_amounts
WITH counted AS (
    SELECT
        o.order_id,
        (SELECT greatest(count(*), 1) FROM product_families f WHERE f.product_id = d.product_id) AS n_family_rows,
        (
            SELECT count(*)
            FROM custom_fields_wide w
            WHERE w.order_id = o.order_id AND year(w.start_ts) <= 2024 AND year(w.end_ts) >= 2024
        ) AS n_field_rows
    FROM active_orders o
    JOIN billing_docs d ON d.doc_id = o.order_id
)
SELECT
    c.*,
    n_family_rows * n_field_rows AS times_counted,
    a.invoiced,
    a.invoiced * (times_counted - 1) AS invoiced_excess
FROM counted c
LEFT JOIN order_year_amounts a ON a.order_id = c.order_id
WHERE times_counted > 1
