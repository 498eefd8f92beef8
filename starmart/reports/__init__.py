"""Business reports on sales records and the star schema."""
