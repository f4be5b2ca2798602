"""Models for segmentation, forecasting, repeat purchases, recommendations and log templates."""
