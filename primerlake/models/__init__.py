"""MLlib models built on the indicator: risk forecasts, a nowcast and vulnerability profiles."""
