SELECT DISTINCT * FROM enrolment_links
