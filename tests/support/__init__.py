"""Test data and independent reference implementations. This package does not import foliocut."""
