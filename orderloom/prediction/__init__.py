"""Predict late deliveries from features available at order time."""
