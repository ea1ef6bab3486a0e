"""DataFrame -> DataFrame operators: corrections, time series, closes, report, merge, status."""
