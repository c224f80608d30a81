"""Statistical models fitted to the lab results."""
