"""Models for robot detection, segmentation, outliers, forecasting and next-page prediction."""
