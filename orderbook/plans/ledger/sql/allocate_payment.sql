-- uses: lines_per_document
-- DuckDB divides decimals as doubles, so shares are worked out in whole millionths.
SELECT
    line_id,
    doc_id,
    (sign(cents) * ((abs(cents) * 20000 + n_lines) // (2 * n_lines)))::DECIMAL(32, 0) * 0.000001 AS paid_share
FROM billing_lines
JOIN (SELECT doc_id, (paid_amount::DECIMAL(30, 2) * 100)::HUGEINT AS cents FROM billing_docs) USING (doc_id)
JOIN lines_per_document USING (doc_id)
