"""Business reports on parties, contracts and contacts."""
