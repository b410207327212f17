"""Models trained on the facts: fair ratings, prediction, forecasting, segmentation and anomaly detection."""
