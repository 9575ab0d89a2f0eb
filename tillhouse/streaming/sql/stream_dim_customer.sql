${dim_customer}
