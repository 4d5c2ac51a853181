"""Readers: the device feed, the event lake, the user dimension and telemetry."""
