"""ETL, data quality checks and reporting for an airline data warehouse in PySpark."""
