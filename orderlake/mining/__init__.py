"""Market basket analysis and customer account entity resolution."""
