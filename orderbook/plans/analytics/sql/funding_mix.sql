-- uses: active_orders, order_parties, order_year_amounts
SELECT *, invoiced::DOUBLE / nullif(sum(invoiced) OVER (), 0)::DOUBLE AS invoiced_share
FROM (
    SELECT
        customer_category,
        payer_category,
        third_party_payer,
        count(*) AS n_orders,
        count(DISTINCT d.payer_id) AS n_payers,
        sum(scheduled) AS scheduled,
        sum(invoiced) AS invoiced,
        sum(paid) AS paid
    FROM active_orders
    JOIN order_parties USING (order_id)
    LEFT JOIN order_year_amounts USING (order_id)
    JOIN billing_docs d ON d.doc_id = order_id
    GROUP BY ALL
)
