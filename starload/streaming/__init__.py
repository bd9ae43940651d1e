"""Structured Streaming jobs: arrival counts, the owned-sets fact and the latest profiles, kept up to
date as files land. Each runs with a checkpoint and can be stopped and restarted."""
