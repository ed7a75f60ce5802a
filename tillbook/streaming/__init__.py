"""Structured Streaming jobs over file sources. Each resumes from its checkpoint on restart."""
