SELECT customer_id, name, country, signup_date FROM clean_customers
