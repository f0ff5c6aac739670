"""Jobs that load, refresh and secure the lakehouse."""
