"""MLlib models trained on the landing table to impute missing values and cluster purchases."""
