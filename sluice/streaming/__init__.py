"""Structured Streaming versions of the incremental jobs. Every query keeps
its progress in a checkpoint folder, so a stop and restart resumes where it
left off; sinks are written so that a replayed micro-batch changes nothing."""

#: Files older than this, against the newest one, are ignored by a stream; by
#: default that is a week, and a file uploaded late with its old time is lost.
MAX_FILE_AGE = "36500d"
