"""Transform raw, nested order documents into validated sales tables with Spark."""
