"""Machine learning jobs on log data: risk models, behaviour clustering, forecasts and templates."""
