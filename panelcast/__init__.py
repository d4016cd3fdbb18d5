"""panelcast: forecasting many related monthly series as Spark DataFrame jobs.

The package turns a wide snapshot of monthly values into a long panel, adds
calendar covariates, splits by time, encodes categories, packs series into
model-ready records, fits global forecasters across all series, scores them
with quantiles and compares forecasts with actual values.  Everything is a
lazy DataFrame plan that Spark optimises and runs on a cluster.
"""

__version__ = "0.1.0"
