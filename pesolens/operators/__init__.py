"""DataFrame -> DataFrame building blocks. They perform no I/O and trigger no actions."""
