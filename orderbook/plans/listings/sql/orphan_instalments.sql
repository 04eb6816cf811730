SELECT instalment_id, order_line_id, amount FROM instalments ANTI JOIN billing_lines ON line_id = order_line_id
