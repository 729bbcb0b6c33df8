"""Structured Streaming jobs over the interactions feed.

* :mod:`pulsegauge.streaming.counts` keeps per-post like and comment counts current.
* :mod:`pulsegauge.streaming.alerts` raises one alert per post when its fourth like arrives.
* :mod:`pulsegauge.streaming.surges` raises one alert per post that draws 20 reactions within an hour.

All read interactions as a file stream with the declared schema, keep only
reactions on existing posts when their result is read, and keep their progress
and state in a checkpoint folder, so a restarted query resumes where it stopped
without losing or double-counting an interaction.
"""
