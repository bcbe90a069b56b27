SELECT sales_channel, ${average_order} AS average_order_value FROM ${silver_transactions} GROUP BY ALL
