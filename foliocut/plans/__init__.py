"""Pre- and post-run planning: job validation, destinations, page limits, forecasts and handoff."""
