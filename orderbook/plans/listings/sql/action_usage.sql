SELECT action_id, sum(copies)::BIGINT AS n_links, count(doc_id) AS n_orders
FROM (SELECT *, count(*) AS copies FROM action_links GROUP BY ALL)
GROUP BY action_id
