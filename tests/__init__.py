"""The library's test suite. All names, places and malformed lines in it are synthetic."""
