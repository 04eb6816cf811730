SELECT
    p.party_id,
    if(p.registration_no IS NULL, '5', c.code || ' - ' || c.label) AS category,
    coalesce(p.registration_no, '') AS registration_no,
    coalesce(p.company_name, p.person_name) AS name
FROM parties p
LEFT JOIN code_lists c ON c.kind = 'constant' AND c.entry_id = p.category_id
