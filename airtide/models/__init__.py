"""Forecasting models and feature preprocessing."""
