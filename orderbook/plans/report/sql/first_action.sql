SELECT
    link.doc_id AS order_id,
    link.action_id,
    a.ref AS action_ref,
    a.label AS action_label,
    mode.label AS action_mode,
    site.code AS site_code,
    site.label AS site_label
FROM (SELECT DISTINCT ON (doc_id) * FROM action_links WHERE doc_id IS NOT NULL ORDER BY action_id NULLS FIRST) link
LEFT JOIN training_actions a USING (action_id)
LEFT JOIN code_lists mode ON mode.kind = 'constant' AND mode.entry_id = a.status_id
LEFT JOIN code_lists site ON site.kind = 'site' AND site.entry_id = a.site_id
