"""Models trained on page views: gender prediction, next-minute forecasting, segmentation and recommendations."""
