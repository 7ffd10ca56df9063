"""Jobs that incrementally update feature and score tables as data arrives."""
