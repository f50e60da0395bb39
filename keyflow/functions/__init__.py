"""Column expressions used by the jobs: text, time and scoring."""
