"""DataFrame -> DataFrame operators of the creator analytics library."""
