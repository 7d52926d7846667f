"""Analytics on the stored quotes: current rates, series statistics, market views and conversions."""
