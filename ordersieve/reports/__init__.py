"""Business reports computed from the clean orders."""
