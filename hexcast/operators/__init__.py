"""DataFrame -> DataFrame building blocks; every operator handles all series at once."""
