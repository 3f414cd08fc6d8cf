"""Typed table readers, raw-line parsers with quarantine, and text, snapshot and change-log sinks."""
