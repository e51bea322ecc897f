"""Storage for job data: scratch space, output tables and resumable stages."""
