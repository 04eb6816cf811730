-- uses: billed_instalments, net_credit_notes
-- Weights are in cents and shares in whole millionths. Where weights cancel out, each counts as 1.
WITH line_cents AS (
    SELECT line_id, doc_id, (coalesce(amount, 0)::DECIMAL(30, 2) * 100)::HUGEINT AS cents FROM billing_lines
),
line_fractions AS (
    SELECT
        l.line_id,
        l.cents,
        (coalesce(d.paid_amount, 0)::DECIMAL(30, 2) * 1000000)::HUGEINT * if(sum(l.cents) OVER doc = 0, 1, l.cents)
            AS cash,
        if(sum(l.cents) OVER doc = 0, count(*) OVER doc, sum(l.cents) OVER doc) AS whole
    FROM line_cents l
    JOIN billing_docs d USING (doc_id)
    WINDOW doc AS (PARTITION BY l.doc_id)
),
line_values AS (
    SELECT
        line_id AS invoice_line_id,
        (credit_amount * 1000000)::HUGEINT AS credits,
        credits + cents * 10000 AS line_net,
        credits + sign(cash) * sign(whole) * ((2 * abs(cash) + abs(whole)) // (2 * abs(whole))) AS line_cash
    FROM line_fractions
    JOIN net_credit_notes USING (line_id)
),
taken AS (
    SELECT *, (coalesce(amount, 0)::DECIMAL(30, 2) * 100)::HUGEINT AS cents
    FROM billed_instalments
    WHERE fiscal_year IS NOT NULL
),
fractions AS (
    SELECT
        order_id,
        fiscal_year,
        amount,
        line_net * if(sum(cents) OVER line = 0, 1, cents) AS net,
        line_cash * if(sum(cents) OVER line = 0, 1, cents) AS cash,
        if(sum(cents) OVER line = 0, count(*) OVER line, sum(cents) OVER line) AS whole
    FROM taken
    JOIN line_values USING (invoice_line_id)
    WINDOW line AS (PARTITION BY invoice_line_id)
)
SELECT
    order_id,
    fiscal_year,
    coalesce(sum(amount), 0)::DECIMAL(38, 6) AS scheduled,
    sum(sign(net) * sign(whole) * ((2 * abs(net) + abs(whole)) // (2 * abs(whole))))::DECIMAL(32, 0) * 0.000001
        AS invoiced,
    sum(sign(cash) * sign(whole) * ((2 * abs(cash) + abs(whole)) // (2 * abs(whole))))::DECIMAL(32, 0) * 0.000001
        AS paid
FROM fractions
GROUP BY order_id, fiscal_year
