"""End-to-end jobs: the CSV report, the test data generator and the tuning comparison."""
