"""Machine learning models for imputing missing values and detecting anomalies."""
