"""Structured Streaming jobs over the rating feed and the film catalog.

Every job reads its source as a file stream, keeps its state in the
checkpoint folder it is given, and writes through exactly-once file sinks or
batch-id-keyed folders, so a restart from the checkpoint neither loses nor
repeats output.  Runs use the available-now trigger: each call processes what
has arrived since the last call and stops.
"""
