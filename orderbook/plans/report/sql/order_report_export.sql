-- uses: order_report_user
SELECT
    report_year,
    nullif(structure_code, '') AS structure_code,
    count(*) AS n_rows,
    coalesce(sum(length(subject)), 0)::BIGINT AS subject_chars,
    count(*) - count(external_ref) AS n_null_external,
    count(*) FILTER (external_ref = '') AS n_empty_external,
    sum(scheduled) AS scheduled,
    sum(invoiced) AS invoiced,
    sum(paid) AS paid
FROM order_report_user
GROUP BY 1, 2
