SELECT doc_id, structure_id, ref, total_amount FROM billing_docs WHERE doc_type = 1400049 AND structure_id = 28567
