"""Models trained on the reconciled history: forecasts, prediction intervals, risks, segments and outlier scores."""
