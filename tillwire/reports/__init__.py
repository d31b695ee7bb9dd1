"""Read-only sync reports covering backlogs, service health, the product catalogue and the change feed."""
