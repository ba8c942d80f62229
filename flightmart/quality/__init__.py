"""Data quality jobs that detect source data issues and audit how the loads handle them."""
