"""DataFrame -> DataFrame operators; each works on a batch table or a stream unless noted."""
