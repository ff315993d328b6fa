"""Sources: table readers, forecast requests, the fetch job and payload parsing."""
