"""The speed layer: Structured Streaming queries and the batch replay of their watermark rule."""
