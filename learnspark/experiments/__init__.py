"""Statistics on the benchmark runs and scores of deployment scenarios."""
