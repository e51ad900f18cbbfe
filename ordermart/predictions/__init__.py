"""Models trained on order history: forecasting, risk scoring, segmentation and imputation."""
