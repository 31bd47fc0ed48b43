"""Statistical models for fine risk, missed fines, revenue forecasting, vendor segmentation and anomaly detection."""
