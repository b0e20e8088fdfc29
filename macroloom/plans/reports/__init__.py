"""Reports on economic conditions within and across economies."""
