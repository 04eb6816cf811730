-- uses: net_credit_notes
SELECT
    doc_id AS invoice_id,
    (sign(cents) * ((abs(cents) * 20000 + n_lines) // (2 * n_lines)))::DECIMAL(32, 0) * 0.000001 AS mean_net_amount
FROM (
    SELECT doc_id, count(*) AS n_lines, ((sum(n.amount) + sum(n.credit_amount)) * 100)::HUGEINT AS cents
    FROM billing_docs
    JOIN billing_lines USING (doc_id)
    JOIN net_credit_notes n USING (line_id)
    WHERE doc_type = 1400004
    GROUP BY doc_id
)
