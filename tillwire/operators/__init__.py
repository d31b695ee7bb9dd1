"""DataFrame transformations for change capture, delivery, inbound sync and retention."""
