"""I/O for source files, exports, scratch storage and lake tables."""
