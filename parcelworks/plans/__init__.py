"""End-to-end flows: refreshes, delivery replays and daily report tasks."""
