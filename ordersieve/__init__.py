"""Clean raw shop orders with full row reconciliation and run revenue analytics on Spark."""
