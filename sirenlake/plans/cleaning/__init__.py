"""Jobs and queries for the clean table, individual cleaning steps and rejected rows."""
