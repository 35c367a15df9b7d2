"""The shop's data model: order documents, staged cart lines and sales metrics."""
