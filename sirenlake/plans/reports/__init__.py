"""Reports on call volume, response time and workload."""
