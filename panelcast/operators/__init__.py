"""DataFrame → DataFrame operators over panels, calendars, releases and forecasts."""
