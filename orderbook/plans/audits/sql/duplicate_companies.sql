WITH RECURSIVE cleaned AS (
    SELECT
        party_id,
        nullif(nullif(regexp_extract(replace(registration_no, ' ', ''), '^\d{14}$'), ''), repeat('0', 14)) AS number,
        nullif(regexp_replace(lower(strip_accents(company_name)), '[^\p{L}\p{Nd}]', '', 'g'), '') AS name
    FROM parties
),
matches(here, there) AS (
    SELECT a.party_id, b.party_id FROM cleaned a JOIN cleaned b USING (number)
    UNION
    SELECT a.party_id, b.party_id FROM cleaned a JOIN cleaned b USING (name)
),
reachable(party_id, here) AS (
    SELECT party_id, party_id FROM parties
    UNION
    SELECT r.party_id, m.there FROM reachable r JOIN matches m USING (here)
)
SELECT party_id, min(here) AS group_id, count(*) AS group_size FROM reachable GROUP BY party_id HAVING group_size > 1
