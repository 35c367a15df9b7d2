"""Data quality audits and cross-layer reconciliation."""
