"""Data quality monitors for the completeness, timeliness and plausibility of the archive."""
