"""ETL jobs that build and update the silver and gold tables from raw deliveries."""
