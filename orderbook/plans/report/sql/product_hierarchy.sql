SELECT
    p.product_id,
    parent.code AS family_code,
    parent.label AS family_label,
    linked.code AS subfamily_code,
    linked.label AS subfamily_label,
    p.code AS product_code,
    theme.code AS theme_code,
    theme.label AS theme_label
FROM products p
LEFT JOIN code_lists theme ON theme.kind = 'constant' AND theme.entry_id = p.theme_id
LEFT JOIN product_families link ON link.product_id = p.product_id
LEFT JOIN code_lists linked ON linked.kind = 'family' AND linked.entry_id = link.family_id
LEFT JOIN code_lists parent ON parent.kind = 'family' AND parent.entry_id = linked.parent_id
