"""Models trained on the clean orders. Each is designed to be evaluated on later orders."""
