"""Models trained on historical records to impute missing values or flag outliers."""
