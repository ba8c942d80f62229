"""Readers and writers for operational tables, warehouse tables, CSV, SQL dumps and JDBC."""
