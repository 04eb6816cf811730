-- uses: order_summary
SELECT
    detail_level,
    if(detail_level >= 1, structure_id, NULL) AS structure_id,
    if(detail_level >= 2, family_id, NULL) AS family_id,
    if(detail_level >= 3, subfamily_id, NULL) AS subfamily_id,
    count(*) AS n_orders,
    sum(scheduled) AS scheduled,
    sum(invoiced) AS invoiced,
    sum(paid) AS paid
FROM (SELECT *, unnest([0, 1, 2, 3]) AS detail_level FROM order_summary)
GROUP BY 1, 2, 3, 4
