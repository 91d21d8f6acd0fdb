"""Models trained on the feeds: segmentation, event scoring, forecasting and imputation."""
