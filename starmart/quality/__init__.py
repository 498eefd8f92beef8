"""Pre-load data quality checks for raw deliveries and post-load audits of the star schema."""
