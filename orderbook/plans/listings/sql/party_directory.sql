SELECT party_id, ifnull(person_name, company_name) AS addressee, ifnull(registration_no, '') AS registration_no
FROM parties
