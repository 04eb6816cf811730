SELECT doc_id, count(*) AS n_links, count(DISTINCT enrolment_id) AS n_enrolments
FROM enrolment_links
WHERE doc_id IS NOT NULL
GROUP BY doc_id
