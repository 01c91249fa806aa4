SELECT * FROM orphan_orders
