"""Composed pipelines: the chain from wide snapshot to compared forecasts."""
