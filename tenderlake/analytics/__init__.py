"""Reports that supplement the three data marts. Each takes the landing table as a DataFrame."""
