SELECT
    party_id,
    category_id,
    (SELECT code FROM code_lists WHERE kind = 'constant' AND entry_id = category_id) AS category_code
FROM parties
