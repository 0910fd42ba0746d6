"""End-to-end jobs that publish tables and log every run."""
