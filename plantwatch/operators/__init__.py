"""DataFrame operators: fitting, scoring, alerting, series and metrics."""
