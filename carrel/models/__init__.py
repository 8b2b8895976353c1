"""Models trained on usage data: forecasting, recommendation, segmentation and missing-value imputation."""
