"""End-to-end jobs that read a source, apply the operators and write tables and reports to an output folder."""
