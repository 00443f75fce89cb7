"""Learned models: post classifiers, volume forecasts, topics and product aliases."""
