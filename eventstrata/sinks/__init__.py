"""Writers: the raw zone, versioned model tables and the append-only bronze table."""
