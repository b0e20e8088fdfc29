"""Convert series to other frequencies, units and price levels."""
