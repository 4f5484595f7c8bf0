"""Estimates and forecasts. Only bounded-size model parameters are collected to the driver."""
