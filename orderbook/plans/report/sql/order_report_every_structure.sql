-- uses: report_descriptions, ledger_rows
SELECT
    r.* EXCLUDE (n_merged),
    a.scheduled * n_merged AS scheduled,
    a.invoiced * n_merged AS invoiced,
    a.paid * n_merged AS paid
FROM report_descriptions r
LEFT JOIN (
    SELECT
        order_id,
        if(invoice_line_id IS NULL, structure_id, invoice_structure_id) AS booked_by,
        sum(scheduled) AS scheduled,
        sum(invoiced) AS invoiced,
        sum(paid) AS paid
    FROM ledger_rows
    WHERE fiscal_year = 2024
    GROUP BY ALL
) a ON a.order_id = r.order_id AND a.booked_by = r.structure_id
WHERE r.structure_id IN (SELECT entry_id FROM code_lists WHERE kind = 'structure')
