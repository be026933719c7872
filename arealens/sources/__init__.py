"""Reading and writing: pipeline tables, the versioned warehouse, CSV hand-offs and the survey service."""
