"""DataFrame transformations for the pipeline, including cleaning, forecasting and diagnostics."""
