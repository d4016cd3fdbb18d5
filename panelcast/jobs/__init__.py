"""Runnable jobs: each takes a session and the folder holding the input
tables (`<root>/<table>.parquet`) and returns the job's result DataFrame.

Jobs that publish tables write them under the session's checkpoint folder
(see `panelcast.workspace`) and return what they wrote.
"""
