"""Warehouse maintenance: deployment, materialized report refreshes, exports and dumps."""
