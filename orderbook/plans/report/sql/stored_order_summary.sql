-- uses: order_summary
SELECT * FROM order_summary
