"""I/O for input tables, output folders, transactional tables and the visit store."""
