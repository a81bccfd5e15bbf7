"""Split tables into batches that fit the request limits of an external log store."""
