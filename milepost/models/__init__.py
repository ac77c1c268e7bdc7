"""Traffic forecasting and clustering models built with Spark MLlib."""
