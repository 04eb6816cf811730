SELECT * FROM billing_docs
