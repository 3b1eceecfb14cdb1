"""Models trained on warehouse data for prediction, forecasting, segmentation and recommendation."""
