"""Global forecasters fitted across all series as Spark jobs."""
