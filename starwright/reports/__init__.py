"""Reports on consumption, revenue and stock, including the dashboard datasets."""
