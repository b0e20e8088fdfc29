"""The transformation layers between raw observations and the dashboard mart."""
