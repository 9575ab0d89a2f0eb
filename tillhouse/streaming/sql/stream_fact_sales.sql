${fact_sales}
