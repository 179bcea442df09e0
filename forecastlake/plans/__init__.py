"""Reports over the request log, the raw archive and the warehouse table."""
