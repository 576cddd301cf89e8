SELECT rank() OVER (ORDER BY total_amount DESC NULLS LAST) AS sales_rank, country, total_amount
FROM ({{accepted_sales}})
