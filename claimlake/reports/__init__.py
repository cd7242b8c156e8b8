"""Reports implemented as read-only DataFrame transformations."""
