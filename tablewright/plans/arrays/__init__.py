"""Jobs on vector tables and sparse matrices."""
