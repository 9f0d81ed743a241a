"""Structured Streaming jobs: raw landing, live leaderboards and the
sentiment feed, each exactly once across restarts."""
