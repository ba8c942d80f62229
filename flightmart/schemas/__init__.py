"""Schema definitions for the operational source tables and the warehouse tables."""
