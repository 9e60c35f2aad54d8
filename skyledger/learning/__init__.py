"""Models for outcome prediction, missing-value imputation and anomaly detection."""
