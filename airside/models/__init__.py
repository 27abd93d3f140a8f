"""Prediction and forecasting models, trained on historical data and scored on later rows."""
