"""Data sources and sinks: datasets, export files, the warehouse and databases."""
