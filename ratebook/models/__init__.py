"""Models fitted to rate data: price levels, tiers, forecasts, code type imputation and code matching."""
