"""Long-running jobs: the seven job presets, metric jobs with state, event log, raw archive, event-time streams."""
