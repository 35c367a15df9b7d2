"""Order and customer models. Each is trained only on data from before its cutoff date."""
