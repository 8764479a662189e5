"""Models of customer behaviour: clusters, forecasts, segment suggestions and lifetimes."""
