-- uses: billed_instalments
-- The lowest order id spreads along the links until no document's label falls any further.
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([order_id, invoice_id]) AS here, unnest([invoice_id, order_id]) AS there
    FROM billed_instalments
),
labels(doc_id, cluster_id) USING KEY (doc_id) AS (
    SELECT DISTINCT order_id, order_id FROM billed_instalments
    UNION ALL
    SELECT l.there, min(fresh.cluster_id)
    FROM labels fresh
    JOIN links l ON l.here = fresh.doc_id
    LEFT JOIN recurring.labels known ON known.doc_id = l.there
    WHERE known.cluster_id IS NULL OR fresh.cluster_id < known.cluster_id
    GROUP BY l.there
)
SELECT
    cluster_id,
    count(*) FILTER (is_order) AS n_orders,
    count(*) FILTER (NOT is_order) AS n_invoices,
    coalesce(sum(total_amount) FILTER (is_order), 0) AS ordered,
    coalesce(sum(total_amount) FILTER (NOT is_order), 0) AS invoiced,
    coalesce(sum(paid_amount) FILTER (NOT is_order), 0) AS paid
FROM labels
JOIN (SELECT *, doc_type IS NOT DISTINCT FROM 1400002 AS is_order FROM billing_docs) USING (doc_id)
GROUP BY cluster_id
