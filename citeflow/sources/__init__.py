"""Readers for XML deliveries, registry pages, stored schemas and warehouse tables."""
