-- uses: billed_instalments, net_credit_notes, lines_per_document
-- The terms of the ledger's formulas for every billed row of every year, with money in cents.
WITH stakes AS (
    SELECT
        fiscal_year,
        order_id,
        structure_id,
        invoice_id,
        invoice_line_id,
        count(*) AS n_own,
        sum(amount) AS own_amount
    FROM billed_instalments
    WHERE fiscal_year IS NOT NULL
    GROUP BY ALL
)
SELECT
    s.*,
    d.structure_id AS invoice_structure_id,
    sum(s.n_own) OVER (PARTITION BY s.fiscal_year, s.invoice_line_id) AS n_sharing,
    n.n_lines,
    greatest(c.n_credits, 1) AS repeats,
    (c.amount::DECIMAL(30, 2) * 100)::HUGEINT AS line_cents,
    (d.paid_amount::DECIMAL(30, 2) * 100)::HUGEINT AS paid_cents,
    (c.credit_amount * 100)::HUGEINT AS credit_cents
FROM stakes s
JOIN net_credit_notes c ON c.line_id = s.invoice_line_id
JOIN billing_docs d ON d.doc_id = s.invoice_id
JOIN lines_per_document n ON n.doc_id = s.invoice_id
