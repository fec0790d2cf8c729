"""Structured Streaming jobs. None uses a watermark, since captures can arrive days late and must not be dropped."""
