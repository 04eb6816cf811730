-- uses: ledger_rows, report_descriptions
SELECT
    structure_id,
    coalesce(sum(invoiced), 0) AS in_ledger,
    coalesce(sum(invoiced) FILTER (NOT own), 0) AS by_other_centres,
    coalesce(sum(invoiced) FILTER (own AND times IS NULL), 0) AS on_unreported_orders,
    coalesce(sum(invoiced * (times - 1)) FILTER (own), 0) AS repeated,
    in_ledger - by_other_centres - on_unreported_orders + repeated AS reported
FROM (SELECT *, (structure_id = invoice_structure_id) IS TRUE AS own FROM ledger_rows WHERE fiscal_year = 2024)
LEFT JOIN (SELECT order_id, sum(n_merged)::BIGINT AS times FROM report_descriptions GROUP BY ALL) USING (order_id)
GROUP BY structure_id
