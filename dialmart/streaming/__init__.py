"""Structured Streaming jobs. Each keeps exact results in a stored table after every micro-batch and resumes on restart."""
