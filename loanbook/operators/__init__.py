"""DataFrame -> DataFrame analytics over a conformed loan book."""
