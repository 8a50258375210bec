"""Jobs that run the collectors and monitor their sources."""
