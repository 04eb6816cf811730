-- uses: custom_fields_wide
SELECT doc_id AS order_id, if(count(DISTINCT activity_domain) = 1, any_value(activity_domain), NULL) AS recorded_domain
FROM billing_docs
LEFT JOIN custom_fields_wide w ON w.order_id = doc_id
WHERE doc_type = 1400002
GROUP BY doc_id
