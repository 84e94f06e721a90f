"""End-to-end jobs: request replays, the ingestion cycle and message publishing."""
