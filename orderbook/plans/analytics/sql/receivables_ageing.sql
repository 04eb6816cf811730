-- uses: invoice_due_dates
SELECT
    payer_id,
    count(*) AS n_invoices,
    sum(balance) AS outstanding,
    coalesce(sum(balance) FILTER (age < 1), 0) AS not_due,
    coalesce(sum(balance) FILTER (age BETWEEN 1 AND 30), 0) AS days_1_30,
    coalesce(sum(balance) FILTER (age BETWEEN 31 AND 60), 0) AS days_31_60,
    coalesce(sum(balance) FILTER (age BETWEEN 61 AND 90), 0) AS days_61_90,
    coalesce(sum(balance) FILTER (age > 90), 0) AS days_over_90,
    coalesce(sum(balance) FILTER (age IS NULL), 0) AS undated
FROM (
    SELECT
        payer_id,
        coalesce(total_amount, 0) - coalesce(paid_amount, 0) AS balance,
        DATE '2025-06-30' - due_ts::DATE AS age
    FROM billing_docs
    LEFT JOIN invoice_due_dates USING (doc_id)
    WHERE doc_type = 1400004
)
WHERE balance > 0
GROUP BY payer_id
