"""Models trained on the typed tables to impute missing values and detect anomalies."""
