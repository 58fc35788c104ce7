"""Structured Streaming jobs: sweeping a landing folder as a file stream, keeping the daily metrics
current, and merging redeliveries as they arrive. Each job records progress in a checkpoint folder,
so a stopped job resumes where it left off and never consumes a file twice."""
